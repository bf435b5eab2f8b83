"""Jobs that process API requests to the forecast service."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import cached
from seriescast.functions.numbers import format_dollars
from seriescast.operators.requests import (
    RESPONSE_COLUMNS,
    build_response_lookup,
    build_responses,
    get_rejected_requests,
    validate,
)
from seriescast.operators.sequences import SequenceExtent
from seriescast.operators.serving import forecast_reliability, with_forecast
from seriescast.plans.readers import read_ready_stocks, read_serving_state
from seriescast.settings import MAX_HORIZON
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace


def _validate_distinct_requests(tables: InputTables, stocks: DataFrame) -> DataFrame:
    raw_requests = tables["api_requests"]
    return validate(raw_requests.distinct(), stocks, counted_in=raw_requests)


def validate_requests(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Validate each request's route, ticker and horizon, and assign its status code and reliability warning.

    Writes ``checked_requests``, and ``refused_requests`` with the original input and the rejection reason.
    """
    tables = InputTables(spark, data_dir)
    with cached(
        _validate_distinct_requests(tables, tables["stocks"].select("ticker"))
    ) as validated:
        return Workspace(spark, out_dir).publish(
            checked_requests=validated.select(
                "request_id", "outcome", "status_code", "horizon", "reliability"
            ),
            refused_requests=get_rejected_requests(validated),
        )


def answer_requests(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    preloaded_dir: str | None = None,
) -> DataFrame:
    """Build responses to all requests in one batch, predicting prices from the raw requests, run log and bars.

    Writes ``answers``. If ``preloaded_dir`` is set, uses the ``serving_state`` stored there, so the requests are the
    only input table read.
    """
    tables = InputTables(spark, data_dir)
    validated = _validate_distinct_requests(
        tables,
        build_response_lookup(
            read_serving_state(tables, SequenceExtent.LAST, preloaded_dir)
        ),
    )
    return (
        Workspace(spark, out_dir)
        .publish(answers=build_responses(validated))
        .select("request_id", *RESPONSE_COLUMNS)
    )


def forecast_headlines(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the dashboard metrics for each requested stock and horizon, as numbers and as formatted text."""
    tables = InputTables(spark, data_dir)
    accepted = _validate_distinct_requests(tables, tables["stocks"]).where(
        F.isnotnull("horizon")
    )
    request_counts = accepted.groupBy("ticker", "horizon").agg(
        F.count("*").alias("requests")
    )
    forecasts = with_forecast(
        read_ready_stocks(tables, SequenceExtent.LAST), MAX_HORIZON
    )
    predicted_price = F.element_at("forecast", F.col("horizon"))
    return request_counts.join(forecasts, "ticker").select(
        *request_counts.columns,
        F.col("last_close").alias("last_actual"),
        predicted_price.alias("last_predicted"),
        forecast_reliability("horizon").alias("reliability"),
        format_dollars("last_close").alias("last_actual_text"),
        format_dollars(predicted_price).alias("last_predicted_text"),
    )


def approx_hot_tickers(
    spark: SparkSession, data_dir: Folders, share: float = 0.005
) -> DataFrame:
    """Find the tickers that receive at least ``share`` of the requests, to decide which models and data to keep loaded.

    Clients can send any string as a ticker, so counts are estimated with a fixed-size frequent-items sketch. Its error
    is below a tenth of ``share``, and the threshold is lowered by that margin to avoid false negatives.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1.")
    top_k = F.expr(
        f"approx_top_k(ticker, {math.ceil(2 / share)}, {math.ceil(40 / share)})"
    )
    return (
        InputTables(spark, data_dir)["api_requests"]
        .where("endpoint IN ('predict', 'visualize') AND ticker IS NOT NULL")
        .select("request_id", "ticker")
        .distinct()
        .agg(top_k.alias("top"), F.count("*").alias("total_requests"))
        .select(F.inline("top").alias("ticker", "est_requests"), "total_requests")
        .where(F.col("est_requests") >= 0.9 * share * F.col("total_requests"))
    )
