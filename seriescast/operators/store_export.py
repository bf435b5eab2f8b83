"""Convert the run log to run store files, in the layout that ``sources.run_store`` reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize, union_all
from seriescast.operators.skew import salted_join
from seriescast.sources.inputs import InputTables


def _is_unsafe_path_segment(col_name: str) -> Column:
    """Check whether an id or key is unsafe to use as a single path segment."""
    return F.col(col_name).isin("", ".", "..") | F.col(col_name).contains("/")


def _quote_name(col_name: str) -> Column:
    return F.concat(
        F.lit("'"), F.regexp_replace(col_name, r"\r\n|[\r\n]", " "), F.lit("'")
    )


def _format_meta_body(**fields: Column) -> Column:
    string_fields = {
        key: F.coalesce(value.cast("string"), F.lit("null"))
        for key, value in fields.items()
    }
    return F.concat(
        *[
            F.concat(F.lit(f"{key}: "), text, F.lit("\n"))
            for key, text in string_fields.items()
        ]
    )


def _format_metric_line(point: Column) -> Column:
    value_str = F.replace(
        F.lower(point.metric_value.cast("string")), F.lit("infinity"), F.lit("inf")
    )
    return F.concat(
        F.concat_ws(" ", F.unix_millis(point.logged_at), value_str, point.step),
        F.lit("\n"),
    )


def _build_experiment_files(run_log: InputTables) -> DataFrame:
    body = _format_meta_body(
        creation_time=F.unix_millis("creation_ts"),
        experiment_id=_quote_name("experiment_id"),
        lifecycle_stage=_quote_name("lifecycle"),
        name=_quote_name("experiment_name"),
    )
    return run_log["experiments"].select(
        "experiment_id",
        F.lit("experiment").alias("kind"),
        F.col("creation_ts").alias("modified_at"),
        body.alias("body"),
        F.when(_is_unsafe_path_segment("experiment_id"), "unsafe_experiment_id").alias(
            "reason"
        ),
    )


def _build_run_files(run_log: InputTables) -> DataFrame:
    body = _format_meta_body(
        end_time=F.unix_millis("end_ts"),
        experiment_id=_quote_name("experiment_id"),
        lifecycle_stage=_quote_name("lifecycle"),
        run_id=_quote_name("run_id"),
        run_name=_quote_name("run_name"),
        start_time=F.unix_millis("start_ts"),
        status=F.col("status"),
    )
    reason = (
        F.when(F.isnull("known"), "unknown_experiment")
        .when(_is_unsafe_path_segment("experiment_id"), "unsafe_experiment_id")
        .when(_is_unsafe_path_segment("run_id"), "unsafe_run_id")
    )
    experiment_ids_df = run_log["experiments"].selectExpr(
        "experiment_id", "true AS known"
    )
    return salted_join(
        run_log["runs"], experiment_ids_df, "experiment_id", ["run_id"]
    ).select(
        "experiment_id",
        "run_id",
        F.lit("run").alias("kind"),
        F.greatest("start_ts", "end_ts").alias("modified_at"),
        body.alias("body"),
        reason.alias("reason"),
    )


def _build_value_files(run_log: InputTables, kind: str) -> DataFrame:
    grouped = run_log[f"run_{kind}s"].groupBy(
        "run_id", F.col(f"{kind}_key").alias("key")
    )
    return grouped.agg(F.lit(kind).alias("kind"), F.max(f"{kind}_value").alias("body"))


def _build_metric_files(run_log: InputTables) -> DataFrame:
    """Build one row per metric file. All of a file's points are collected into that row, so deduplicate them first."""
    points = F.sort_array(
        F.collect_list(F.struct("logged_at", "step", "metric_value"))
    ).alias("points")
    metrics_df = (
        run_log["run_metrics"]
        .distinct()
        .groupBy("run_id", F.col("metric_key").alias("key"))
        .agg(points)
    )
    return metrics_df.select(
        "run_id",
        "key",
        F.lit("metric").alias("kind"),
        F.array_join(F.transform("points", _format_metric_line), "").alias("body"),
        F.size("points").cast("bigint").alias("n_points"),
        F.element_at("points", -1).logged_at.alias("last_logged"),
    )


def store_files(run_log: InputTables) -> DataFrame:
    """Return one row per run store file. Files that cannot be exported have a non-null ``reason``."""
    runs_df = materialize(_build_run_files(run_log))
    entries_df = materialize(
        union_all(
            [
                _build_value_files(run_log, "param"),
                _build_value_files(run_log, "tag"),
                _build_metric_files(run_log),
            ]
        )
    )
    unknown_run_reason = F.when(F.isnull("experiment_id"), "unknown_run")
    run_entries_df = salted_join(
        entries_df, runs_df.drop("kind", "body"), "run_id", ["kind", "key"]
    ).withColumns(
        {
            "modified_at": F.coalesce("last_logged", "modified_at"),
            "reason": F.coalesce(
                unknown_run_reason,
                "reason",
                F.when(_is_unsafe_path_segment("key"), "unsafe_key"),
            ),
        }
    )
    file_name = F.coalesce(F.concat("kind", F.lit("s/"), "key"), F.lit("meta.yaml"))
    files_df = union_all(
        [_build_experiment_files(run_log), runs_df, run_entries_df.drop("last_logged")]
    )
    return files_df.withColumn(
        "file_path", F.concat_ws("/", "experiment_id", "run_id", file_name)
    )
