"""Parse a run store: a directory tree of small text files, loaded as rows of ``file_path`` and ``body``.

::

    EXPERIMENT/meta.yaml            lines of "key: value"
    EXPERIMENT/RUN/meta.yaml        lines of "key: value"
    EXPERIMENT/RUN/params/KEY       one value
    EXPERIMENT/RUN/tags/KEY         one value
    EXPERIMENT/RUN/metrics/KEY      lines of "milliseconds value step"
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.calendar import from_epoch_millis
from seriescast.functions.numbers import DECIMAL_PATTERN, cast_if_matches

RUN_KEY_COLUMNS = ["experiment_id", "run_id"]


def _filter_run_files(files_df: DataFrame, path_pattern: str) -> DataFrame:
    """Filter files by their path within the run directory; ``key`` is the path below the first subdirectory."""
    segments = F.split("file_path", "/", 4)
    return files_df.where(
        F.col("file_path").rlike(rf"(?s)\A[^/]+/[^/]+/(?:{path_pattern})\z")
    ).select(
        F.get(segments, 0).alias("experiment_id"),
        F.get(segments, 1).alias("run_id"),
        F.get(segments, 3).alias("key"),
        "file_path",
        "body",
    )


def _extract_meta_value(key: str) -> Column:
    """Extract the last value of ``key``, stripping enclosing single quotes. An unquoted ``null`` becomes null."""
    values = F.regexp_extract_all(
        F.concat(F.lit("\n"), "body"), F.lit(rf"\n{key}: ([^\n]*?)(?=\r?\n|\z)")
    )
    return F.regexp_replace(
        F.nullif(F.try_element_at(values, F.lit(-1)), F.lit("null")),
        r"(?s)\A'(.*)'\z",
        "$1",
    )


def parse_experiments(files_df: DataFrame) -> DataFrame:
    """Parse each experiment metadata file into one row, with nulls for missing fields."""
    return files_df.where(F.col("file_path").rlike(r"\A[^/]+/meta\.yaml\z")).select(
        F.substring_index("file_path", "/", 1).alias("experiment_id"),
        _extract_meta_value("name").alias("experiment_name"),
        from_epoch_millis(_extract_meta_value("creation_time")).alias("creation_ts"),
        _extract_meta_value("lifecycle_stage").alias("lifecycle"),
    )


def parse_runs(files_df: DataFrame) -> DataFrame:
    """Parse run metadata files, dropping runs that lack a start time, status or lifecycle stage."""
    runs_df = _filter_run_files(files_df, r"meta\.yaml").select(
        "run_id",
        "experiment_id",
        _extract_meta_value("run_name").alias("run_name"),
        from_epoch_millis(_extract_meta_value("start_time")).alias("start_ts"),
        from_epoch_millis(_extract_meta_value("end_time")).alias("end_ts"),
        cast_if_matches(_extract_meta_value("status"), "[0-9]{1,9}", "int").alias(
            "status"
        ),
        _extract_meta_value("lifecycle_stage").alias("lifecycle"),
    )
    return runs_df.dropna(subset=["start_ts", "status", "lifecycle"])


def find_rejected_folders(files_df: DataFrame, valid_runs_df: DataFrame) -> DataFrame:
    """Return the run directories that did not produce a valid run, with the rejection reason."""
    reason = F.when(F.bool_or(F.isnull("key")), "unsound_meta").otherwise(
        "missing_meta"
    )
    folders_df = (
        _filter_run_files(files_df, r"meta\.yaml|[^/]+/.+")
        .groupBy(RUN_KEY_COLUMNS)
        .agg(reason.alias("reason"))
    )
    return folders_df.join(valid_runs_df, RUN_KEY_COLUMNS, "left_anti")


def entries(files_df: DataFrame, kind: str) -> DataFrame:
    """Return the 'param' or 'tag' key-value pairs of all run directories, with values left as raw text."""
    return _filter_run_files(files_df, f"{kind}s/.+").select(
        *RUN_KEY_COLUMNS,
        F.col("key").alias(f"{kind}_key"),
        F.col("body").alias(f"{kind}_value"),
    )


def parse_metric_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty metric line into typed columns where possible, flagging valid lines as ``good``."""
    fields = F.col("fields")
    is_parsed = (
        F.isnotnull("logged_at") & F.isnotnull("metric_value") & F.isnotnull("step")
    )
    return (
        _filter_run_files(files_df, "metrics/.+")
        .select("*", F.posexplode(F.split("body", r"\r?\n")).alias("position", "text"))
        .where(F.col("text") != "")
        .withColumn("fields", F.split("text", " "))
        .withColumns(
            {
                "metric_key": F.col("key"),
                "line_no": F.col("position") + 1,
                "logged_at": from_epoch_millis(F.get(fields, 0)),
                "metric_value": cast_if_matches(
                    F.get(fields, 1), f"{DECIMAL_PATTERN}|nan|-?inf", "double"
                ),
                "step": cast_if_matches(F.get(fields, 2), "-?[0-9]{1,9}", "int"),
            }
        )
        .withColumn("good", (F.size(fields) == 3) & is_parsed)
    )


def select_valid_metrics(lines_df: DataFrame) -> DataFrame:
    """Return the valid lines as metric records. Duplicates are kept."""
    return lines_df.where("good").select(
        *RUN_KEY_COLUMNS, "metric_key", "line_no", "logged_at", "metric_value", "step"
    )


def select_rejected_metrics(lines_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their file path and line number."""
    return lines_df.where("NOT good").select("file_path", "line_no", "text")
