"""Data profiling for bars: null counts, summary statistics and return histograms."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import union_all
from seriescast.functions.numbers import finite_or_null

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# At these sketch sizes, quantile rank error is nearly always within 0.04% and distinct count error within 2.5%.
QUANTILE_SKETCH_SIZE = 8192
DISTINCT_SKETCH_BITS = 14
NUM_MERGE_GROUPS = 1000


def aggregate_per_column(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, Column]],
    named_in: str = "column_name",
) -> DataFrame:
    """Return one row of aggregates per group and column. Aggregates in one pass and unpivots only the result."""
    profiles = [
        F.struct(
            F.lit(name).alias(named_in),
            *[agg.alias(alias) for alias, agg in build_aggs(name).items()],
        )
        for name in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(F.array(*profiles).alias("profiles"))
        .select(*keys, F.inline("profiles"))
    )


def count_nulls(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count bars and null values per ticker and column."""
    n_bars = F.count("*")
    return aggregate_per_column(
        bars,
        ["ticker"],
        columns,
        lambda name: {"n_bars": n_bars, "n_null": n_bars - F.count(name)},
    )


def _exact_quantile(sorted_values: Column, probability: float) -> Column:
    """Compute a quantile of a sorted array, interpolating linearly between the two nearest values."""
    position = (F.size(sorted_values) - 1) * probability
    lower = sorted_values[F.floor(position)]
    upper = sorted_values[F.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def describe(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per ticker and column.

    Expects bars without nulls. A ticker has at most one value per day, so the collected arrays are bounded. Sorting
    them is twice as fast as Spark's ``percentile``, which counts every value in a hash map.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double")
        return {
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "ordered": F.sort_array(F.collect_list(value)),
        }

    sorted_values = F.col("ordered")
    probabilities = {"lo": 0.0} | QUARTILES | {"hi": 1.0}
    is_constant = (F.size(sorted_values) > 1) & (
        sorted_values[0] == F.element_at(sorted_values, -1)
    )
    return aggregate_per_column(bars, ["ticker"], columns, build_aggs).select(
        "ticker",
        "column_name",
        F.size(sorted_values).cast("bigint").alias("n"),
        "mean",
        F.when(is_constant, 0.0).otherwise(F.col("std")).alias("std"),
        *[
            _exact_quantile(sorted_values, probability).alias(name)
            for name, probability in probabilities.items()
        ],
    )


def _merge_group_id() -> Column:
    """Assign each row to one of ``NUM_MERGE_GROUPS`` groups by partition ID.

    Sketches are merged within these groups first, so that no single task receives a sketch from every scan task.
    """
    return F.spark_partition_id() % NUM_MERGE_GROUPS


def _sketch_quantile_aggregates(probabilities: dict[str, float]) -> list[Column]:
    """Build aggregates that merge the ``sketch`` column and extract named quantiles; null if ``n`` sums to 0."""
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    has_values = F.sum("n") > 0
    return [
        F.when(
            has_values,
            F.kll_sketch_get_quantile_double(merged_sketch, F.lit(probability)),
        ).alias(name)
        for name, probability in probabilities.items()
    ]


def approx_quantiles(
    df: DataFrame, key_col: str, value_col: str, probabilities: dict[str, float]
) -> DataFrame:
    """Compute the exact non-null count ``n`` and approximate quantiles per key."""
    sketches = (
        df.withColumn("merge_group", _merge_group_id())
        .groupBy(key_col, "merge_group")
        .agg(
            F.count(value_col).alias("n"),
            F.kll_sketch_agg_double(value_col, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    return sketches.groupBy(key_col).agg(
        F.sum("n").alias("n"), *_sketch_quantile_aggregates(probabilities)
    )


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize each column's finite values: exact count, min and max; approximate distinct tickers and quartiles."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "n": F.count(name),
            "tickers": F.hll_sketch_agg(
                F.when(F.isnotnull(name), F.col("ticker")), DISTINCT_SKETCH_BITS
            ),
            "lo": F.min(name),
            "sketch": F.kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE),
            "hi": F.max(name),
        }

    # An all-null row does not affect the aggregates, but ensures one output row per column even for empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).select()
    finite_values = union_all([df, null_row]).select(
        _merge_group_id().alias("merge_group"),
        F.xxhash64("ticker").alias("ticker"),
        *[finite_or_null(F.col(name).cast("double")).alias(name) for name in columns],
    )
    return (
        aggregate_per_column(finite_values, ["merge_group"], columns, build_aggs)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("n_tickers"),
            F.min("lo").alias("lo"),
            *_sketch_quantile_aggregates(QUARTILES),
            F.max("hi").alias("hi"),
        )
    )


def histogram_of_returns(
    returns: DataFrame, num_bins: int = 40, bin_width: float = 0.005
) -> DataFrame:
    """Count each ticker's returns in equal-width bins around zero, clamping outliers to the outermost bins."""
    if num_bins < 1 or bin_width <= 0:
        raise ValueError("A histogram needs at least one bin and a positive width.")
    bins_per_unit = 1 / bin_width
    first_bin = -(num_bins // 2)
    position = F.least(
        F.greatest(F.col("ret") * bins_per_unit, F.lit(first_bin)),
        F.lit(first_bin + num_bins - 1),
    )
    bin_no = F.col("bin_no")
    return (
        returns.where(F.isnotnull("ret"))
        .groupBy("ticker", F.floor(position).cast("int").alias("bin_no"))
        .agg(F.count("*").alias("n"))
        .select(
            "ticker",
            bin_no,
            (bin_no / bins_per_unit).alias("bin_lo"),
            ((bin_no + 1) / bins_per_unit).alias("bin_hi"),
            "n",
            (F.col("n") / F.sum("n").over(Window.partitionBy("ticker"))).alias("share"),
        )
    )
