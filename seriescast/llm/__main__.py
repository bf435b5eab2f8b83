"""Command-line interface for the corpus jobs: ``python -m seriescast.llm JOB --data FOLDER --out PATH``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seriescast.llm.queries import JOBS
from seriescast.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="seriescast.llm",
        description="Prepare a corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="path for the result, which must not exist yet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(spark or build_session(), options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
