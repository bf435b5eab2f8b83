"""Restate adjusted closes downloaded on different dates onto a common adjustment basis.

Each download adjusts its closes for the payouts known at the time, so prices from two downloads are not comparable.
The day-over-day change in the adjustment ratio does not depend on later payouts. These steps are therefore computed
within each download and chained as a cumulative product, backwards from the latest date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriescast.functions.numbers import finite_or_null
from seriescast.operators.bars import BAR_KEY, repartition_by_ticker


def _reverse_date_window(*keys: str, up_to: int) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(F.desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, up_to)
    )


def _next_priced_value(col_name: str, *keys: str) -> Column:
    return F.last(F.when(F.isnotnull("ratio"), F.col(col_name)), ignorenulls=True).over(
        _reverse_date_window(*keys, up_to=-1)
    )


def _adjustment_steps(downloads: DataFrame) -> DataFrame:
    """Return one row per bar and download, with the adjustment ``step`` to its next priced date, ``linked_to``."""
    price_aggs = [
        finite_or_null(F.max(name)).alias(name) for name in ("close_px", "adj_close")
    ]
    ratio = F.when(
        (F.col("close_px") > 0) & (F.col("adj_close") > 0),
        F.try_divide("adj_close", "close_px"),
    )
    daily_prices = (
        downloads.groupBy(*BAR_KEY, "fetched_at")
        .agg(*price_aggs)
        .withColumn("ratio", ratio)
    )
    next_date, next_ratio = (
        _next_priced_value(name, "ticker", "fetched_at")
        for name in ("bar_date", "ratio")
    )
    return daily_prices.withColumns(
        {
            "linked_to": F.when(F.isnotnull("ratio"), next_date),
            "step": F.try_divide("ratio", next_ratio),
        }
    )


def restate_closes(downloads: DataFrame) -> DataFrame:
    """Return the latest closes for each bar, with its adjustment ``factor`` and ``restated_close``.

    Each bar keeps only the step to its earliest ``linked_to`` date, from the latest download that has it, since no
    other step can end on the ticker's next priced date. This avoids a join and limits every window partition to one
    row per calendar day.
    """
    link_priority = F.when(
        F.isnotnull("linked_to"), F.struct(-F.unix_date("linked_to"), "fetched_at")
    )
    daily_prices = (
        _adjustment_steps(downloads)
        .groupBy(BAR_KEY)
        .agg(
            *[
                F.max_by(name, "fetched_at").alias(name)
                for name in ("close_px", "adj_close")
            ],
            F.max_by("ratio", F.when(F.isnotnull("ratio"), F.col("fetched_at"))).alias(
                "ratio"
            ),
            F.min("linked_to").alias("linked_to"),
            F.max_by("step", link_priority).alias("step"),
        )
    )
    is_priced = F.isnotnull("ratio")
    is_latest = F.isnull("following")
    is_linked = F.col("linked_to").eqNullSafe(F.col("following"))
    step = F.when(is_latest, F.col("ratio")).when(is_linked, F.col("step"))
    return (
        repartition_by_ticker(daily_prices)
        .withColumn("following", _next_priced_value("bar_date", "ticker"))
        .withColumn(
            "factor",
            F.when(
                is_priced, F.product(step).over(_reverse_date_window("ticker", up_to=0))
            ),
        )
        .withColumns(
            {
                "restated_close": F.col("close_px") * F.col("factor"),
                "unlinked": is_priced & ~is_latest & ~is_linked,
            }
        )
        .select(
            *BAR_KEY, "close_px", "adj_close", "factor", "restated_close", "unlinked"
        )
    )
