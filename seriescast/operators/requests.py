"""Validate forecast service requests and build their responses.

A shorter forecast is a prefix of a longer one, so each stock is forecast once to the maximum horizon and each request
is a lookup. Requests can be heavily skewed towards one ticker, hence the salted join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.calendar import add_business_days
from seriescast.functions.numbers import cast_if_matches
from seriescast.operators.serving import forecast_reliability, with_forecast
from seriescast.operators.skew import salted_join
from seriescast.settings import MAX_HORIZON

RESPONSE_COLUMNS = (
    "outcome",
    "status_code",
    "n_points",
    "last_actual_price",
    "forecast_date",
    "predicted_price",
)

# HTTP status codes for each validation outcome, and for an accepted request whose stock cannot be served.
STATUS_CODES = {
    "accepted": 200,
    "too_far": 400,
    "too_near": 400,
    "no_route": 404,
    "not_found": 404,
    "bad_number": 422,
}
SERVER_ERROR_STATUS = 500

ERROR_MESSAGES = {
    "too_far": f"Forecasts reach at most {MAX_HORIZON} business days ahead.",
    "too_near": "A forecast covers at least one business day.",
    "no_route": "There is no such endpoint.",
    "not_found": "The ticker is not on the stock list.",
    "bad_number": "The horizon is not a whole number.",
}


def _lookup_by_outcome(mapping: dict[str, object]) -> Column:
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))[
        F.col("outcome")
    ]


def validate(
    requests: DataFrame, stocks: DataFrame, counted_in: DataFrame | None = None
) -> DataFrame:
    """Join requests to their stock and add the validation outcome, status code, horizon and reliability.

    ``counted_in`` is passed through to ``salted_join``.
    """
    endpoint, days = F.col("endpoint"), F.col("_days")
    is_predict = endpoint == "predict"
    outcome = (
        F.when(~endpoint.isin("stocks", "visualize", "predict"), "no_route")
        .when(endpoint == "stocks", "accepted")
        .when(is_predict & days.isNull(), "bad_number")
        .when(F.isnull("_listed"), "not_found")
        .when(is_predict & (days > MAX_HORIZON), "too_far")
        .when(is_predict & (days < 1), "too_near")
        .otherwise("accepted")
    )
    horizon = F.when(is_predict & (F.col("outcome") == "accepted"), days).cast("int")
    return (
        salted_join(
            requests,
            stocks.withColumn("_listed", F.lit(True)),
            "ticker",
            ["request_id"],
            counted_in=counted_in,
        )
        # Cast to double, which accepts any number of digits without overflow and is exact within the allowed range.
        .withColumn("_days", cast_if_matches(F.col("n_days"), "-?[0-9]+", "double"))
        .withColumn("outcome", outcome)
        .withColumns(
            {"status_code": _lookup_by_outcome(STATUS_CODES), "horizon": horizon}
        )
        .withColumn("reliability", forecast_reliability("horizon"))
        .drop("_days", "_listed")
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests as they were sent, each with an error ``message`` for the caller."""
    rejected = validated.where("outcome != 'accepted'").drop("horizon", "reliability")
    return rejected.withColumn("message", _lookup_by_outcome(ERROR_MESSAGES))


def build_response_lookup(state: DataFrame) -> DataFrame:
    """Build a lookup table with one compact row per listed stock, holding everything needed to answer requests."""
    return with_forecast(state, MAX_HORIZON).select(
        "ticker", "status", "n_val", "last_date", "last_close", "forecast"
    )


def build_responses(validated: DataFrame) -> DataFrame:
    """Build responses to requests validated against the response lookup table.

    A stock that cannot be served fails only the requests for that stock.
    """
    is_stock_request = F.expr("outcome = 'accepted' AND endpoint != 'stocks'")
    is_served = is_stock_request & (F.col("status") == "ready")
    is_failed = is_stock_request & (F.col("status") != "ready")
    horizon = F.col("horizon")
    return validated.select(
        "request_id",
        "received_at",
        F.when(is_failed, F.col("status")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(is_failed, SERVER_ERROR_STATUS)
        .otherwise(F.col("status_code"))
        .alias("status_code"),
        F.when(is_served, F.col("n_val")).alias("n_points"),
        F.when(is_served, F.col("last_close")).alias("last_actual_price"),
        F.when(is_served, add_business_days("last_date", horizon)).alias(
            "forecast_date"
        ),
        F.when(is_served, F.get("forecast", horizon - 1)).alias("predicted_price"),
    )
