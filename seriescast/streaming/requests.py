"""Streaming jobs that respond to and count forecast service requests.

Requests are deduplicated using Spark's state store. They are joined to their stock within each micro-batch, where hot
tickers can be detected and salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.functions.calendar import truncate_to_utc_hour
from seriescast.operators.requests import (
    build_response_lookup,
    build_responses,
    validate,
)
from seriescast.operators.sequences import SequenceExtent
from seriescast.plans.readers import read_serving_state
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace
from seriescast.streaming.runner import RunningStream, computed, start

ANSWERS_SCHEMA = (
    "request_id bigint, received_at timestamp, outcome string, status_code int, n_points bigint, "
    "last_actual_price double, forecast_date date, predicted_price double"
)
TRAFFIC_SCHEMA = "hour_start timestamp, outcome string, n_requests bigint, n_low_reliability bigint, max_horizon int"


def _deduplicate_requests(calls: DataFrame) -> DataFrame:
    """Drop duplicate requests. A redelivered request has the same timestamp as the original."""
    return calls.dropDuplicates(["request_id", "received_at"])


def keep_answering(
    calls: DataFrame,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
    preloaded_dir: str | None = None,
) -> RunningStream:
    """Append exactly one response per request to ``answers``, even if the request is redelivered.

    All forecasts are precomputed before the stream starts, either from the ``serving_state`` that the startup job
    wrote to ``preloaded_dir`` or from the input tables.
    """
    workspace = Workspace(calls.sparkSession, out_dir)
    state_df = read_serving_state(
        InputTables(workspace.spark, data_dir), SequenceExtent.LAST, preloaded_dir
    )
    lookup_df = materialize(build_response_lookup(state_df))
    answers_table = workspace.table("answers", ANSWERS_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed(batch_df) as requests_df:
            answers_table.append(
                build_responses(validate(requests_df, lookup_df)), label
            )

    return start(
        _deduplicate_requests(calls),
        workspace,
        "answers",
        process_batch,
        answers_table.read,
        every,
    )


def keep_traffic(
    calls: DataFrame,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
) -> RunningStream:
    """Count requests by UTC hour and outcome in ``request_traffic``. Late requests count in their event-time hour."""
    workspace = Workspace(calls.sparkSession, out_dir)
    group_cols = ["hour_start", "outcome"]
    stocks_df = InputTables(workspace.spark, data_dir)["stocks"]
    traffic_table = workspace.table("request_traffic", TRAFFIC_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed(
            batch_df.withColumn("hour_start", truncate_to_utc_hour("received_at"))
        ) as requests_df:
            increments_df = validate(requests_df, stocks_df).selectExpr(
                *group_cols,
                "1L AS n_requests",
                "bigint(reliability <=> 'low') AS n_low_reliability",
                "horizon AS max_horizon",
            )
            totals_df = (
                increments_df.unionByName(
                    traffic_table.read(
                        matching=requests_df.select("hour_start").distinct()
                    )
                )
                .groupBy(group_cols)
                .agg(
                    F.sum("n_requests").alias("n_requests"),
                    F.sum("n_low_reliability").alias("n_low_reliability"),
                    F.max("max_horizon").alias("max_horizon"),
                )
            )
            traffic_table.upsert(totals_df, label)

    return start(
        _deduplicate_requests(calls),
        workspace,
        "traffic",
        process_batch,
        traffic_table.read,
        every,
    )
