"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from seriescast.plans import (
    baselines,
    datasets,
    evaluation,
    exploration,
    forecasts,
    history,
    ingest,
    models,
    requests,
    resuming,
    run_import,
    run_reports,
    run_upkeep,
    search_reports,
    training,
)
from seriescast.session import build_session
from seriescast.sources.inputs import read_stream
from seriescast.sources.tables import Workspace
from seriescast.streaming import bars as bar_streams
from seriescast.streaming import requests as request_streams
from seriescast.streaming import runs as run_streams


def _discover_jobs(*modules: ModuleType) -> list[Callable[..., DataFrame]]:
    """Return the modules' public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    ]


BATCH_JOBS = [
    *_discover_jobs(ingest, history, exploration, datasets),
    *_discover_jobs(training, resuming, baselines),
    *_discover_jobs(run_import, run_upkeep, run_reports, search_reports),
    *_discover_jobs(models, evaluation, forecasts, requests),
]

# Maps each streaming job to its source table.
STREAM_JOBS = {
    bar_streams.keep_bars: "daily_bars",
    bar_streams.keep_file_bars: "bar_files",
    bar_streams.keep_trade_bars: "trades",
    bar_streams.keep_indicators: "daily_bars",
    bar_streams.keep_forecasts: "daily_bars",
    request_streams.keep_answering: "api_requests",
    request_streams.keep_traffic: "api_requests",
    run_streams.keep_progress: "run_metrics",
    run_streams.keep_served_runs: "run_metrics",
}


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add an option for a job parameter, inferring its type from the default value."""
    default = parameter.default
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+"}
    elif default is None:
        kwargs = {"type": int if parameter.annotation == "int | None" else str}
    else:
        kwargs = {"type": type(default)}
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        default=default,
        help="(%(default)s)",
        **kwargs,
    )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    is_streaming = job in STREAM_JOBS
    subparser.set_defaults(job=job)
    if is_streaming:
        subparser.add_argument(
            "--landing",
            required=True,
            help=f"folder where Parquet files of {STREAM_JOBS[job]} land",
        )
    if "data_dir" in parameters:
        subparser.add_argument(
            "--data",
            dest="data_dir",
            nargs="+",
            required=True,
            help="folders of input tables",
        )
    subparser.add_argument(
        "--out",
        dest="out_dir",
        required=is_streaming,
        help="folder for the output tables",
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="result rows to print (%(default)s)"
    )
    subparser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting as KEY=VALUE",
    )
    for parameter in parameters.values():
        if parameter.default is not parameter.empty and parameter.name != "out_dir":
            _add_option(subparser, parameter)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as the help text for its subcommand."""
    parser = argparse.ArgumentParser(
        prog="seriescast", description="Analyse, model and forecast daily price series."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [*BATCH_JOBS, *STREAM_JOBS]:
        doc = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(
                job.__name__, help=doc.splitlines()[0], description=doc
            ),
            job,
        )
    return parser


def run_job(
    spark: SparkSession, job: Callable, out_dir: str | None, **options: object
) -> DataFrame:
    """Run a job to completion.

    If ``out_dir`` is set and the job does not write its own output, save the result as a table named after the job.
    """
    if job in STREAM_JOBS:
        stream_df = read_stream(spark, options.pop("landing"), STREAM_JOBS[job])
        return job(stream_df, out_dir=out_dir, **options).finish()
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, out_dir=out_dir, **options)
    result_df = job(spark, **options)
    return (
        Workspace(spark, out_dir).table(job.__name__).replace(result_df)
        if out_dir
        else result_df
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    n_rows = options.pop("show")
    config = dict(options.pop("conf"))
    try:
        result_df = run_job(spark or build_session(config), **options)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(2, f"seriescast: {error}\n")
    result_df.show(n_rows, truncate=40)
