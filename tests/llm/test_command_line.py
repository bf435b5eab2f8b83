"""Tests for running a corpus job by name from the command line."""

from seriescast.llm.__main__ import main
from tests.llm.support import make_documents_df


def test_job_writes_output(spark, tmp_path):
    make_documents_df(spark, ["Released under the MIT License."]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["license_scan", "--data", str(tmp_path), "--out", f"{tmp_path}/scan"], spark)
    assert spark.read.parquet(f"{tmp_path}/scan").first().labels == "mit"
