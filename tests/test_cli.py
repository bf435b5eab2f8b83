"""Tests for the CLI and for ingesting raw files from a directory."""

import os
from datetime import date
from pathlib import Path

import pytest

from seriescast import cli
from seriescast.plans import ingest
from tests.support.compare import index_by_key
from tests.support.tables import (
    timestamp_at,
    make_history,
    read_output_table,
    write_rows,
)


def test_every_job_is_a_documented_subcommand():
    jobs = [*cli.BATCH_JOBS, *cli.STREAM_JOBS]
    help_text = cli.build_parser().format_help()
    assert len({job.__name__ for job in jobs}) == len(jobs)
    assert all(job.__doc__ and job.__name__ in help_text for job in jobs)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        job.__name__
        for job in [*cli.BATCH_JOBS, *cli.STREAM_JOBS]
        if f"{job.__name__}`" not in readme
    ] == []


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            "train_fixed_models --lr 0.01 --stocks-per-group 8",
            {"lr": 0.01, "stocks_per_group": 8, "epochs": 100},
        ),
        (
            "price_history --no-adjusted --ticker 007",
            {"adjusted": False, "ticker": "007"},
        ),
        ("null_counts --conf a=1 --conf b=x=y", {"conf": [("a", "1"), ("b", "x=y")]}),
        ("period_bars --periods 1mo max", {"periods": ["1mo", "max"]}),
    ],
)
def test_options_are_parsed_to_job_parameter_types(arguments, expected):
    options = vars(
        cli.build_parser().parse_args([*arguments.split(), "--data", "new", "old"])
    )
    assert options["data_dir"] == ["new", "old"] and expected.items() <= options.items()


def test_report_is_printed_and_saved_under_job_name(
    spark, awkward_dir, out_dir, capsys
):
    cli.main(
        ["first_bars", "--data", awkward_dir, "--out", out_dir, "--n-bars", "1"], spark
    )
    assert "GAP_X" in capsys.readouterr().out
    assert (
        len(index_by_key(read_output_table(spark, out_dir, "first_bars"), "ticker"))
        == 14
    )


def test_downstream_job_reads_streaming_output(spark, out_dir, tmp_path):
    write_rows(
        tmp_path / "landing" / "1.parquet",
        "daily_bars",
        make_history("A", [1.0 + i for i in range(52)]),
    )
    cli.main(
        ["keep_bars", "--landing", str(tmp_path / "landing"), "--out", out_dir], spark
    )
    cli.main(["feature_rows", "--data", out_dir, "--out", out_dir], spark)
    assert read_output_table(spark, out_dir, "features").count() == 3


def write_file(path, text, modified_at):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (modified_at.timestamp(),) * 2)


def test_empty_bar_file_is_reported(spark, tmp_path):
    write_file(
        tmp_path / "bar_files/A/good.csv", "Date,Close\n2025-06-27,1\n", timestamp_at()
    )
    write_file(tmp_path / "bar_files/_B/failed.csv", "", timestamp_at())
    report = index_by_key(ingest.bar_file_report(spark, tmp_path), "ticker")
    assert set(report) == {"A", "_B"} and "empty" in report["_B"].values()


def test_bar_files_are_read_from_per_ticker_directories(spark, tmp_path):
    write_rows(
        tmp_path / "daily_bars.parquet", "daily_bars", make_history("A=F", [1.0])
    )
    files = {
        "A=F/new.csv": (2, 60),
        "A=F/stale.csv": (3, -60),
        "B/only.csv": (4, 0),
        "C/notes.txt": (5, 0),
    }
    for name, (close, seconds) in files.items():
        write_file(
            tmp_path / "bar_files" / name,
            f"Date,Close\n2025-06-27,{close}\n",
            timestamp_at(seconds),
        )
    merged = index_by_key(ingest.merge_bar_files(spark, tmp_path), "ticker")
    assert {
        ticker: (bar["close_px"], bar["action"]) for ticker, bar in merged.items()
    } == {
        "A=F": (2, "updated"),
        "B": (4, "inserted"),
    }
    assert (merged["A=F"]["bar_date"], merged["A=F"]["fetched_at"]) == (
        date(2025, 6, 27),
        timestamp_at(60),
    )
