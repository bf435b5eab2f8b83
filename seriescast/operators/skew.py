"""Skew-resistant joins, running aggregates, ranks and medians for data where one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions

# Minimum row count of a hot key. Only the top MAX_HOT_KEYS are salted; adaptive query execution splits the rest.
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 100
SALTS_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return the hashes of the most frequent key values that reach the hot key threshold, including null."""
    counts_df = df.groupBy(F.xxhash64(key).alias("hashed")).agg(F.count("*").alias("n"))
    hot_keys_df = (
        counts_df.where(F.col("n") >= HOT_KEY_ROW_THRESHOLD)
        .orderBy(F.desc("n"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.hashed for row in hot_keys_df.collect()]


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join facts to a lookup table with unique keys, salting hot keys to spread them across all tasks.

    Only the lookup rows of hot keys are replicated. Pass ``counted_in`` to detect hot keys from a DataFrame that is
    cheaper to read than the facts. No join hint is set, so Spark broadcasts the lookup only if it is small enough.
    """
    hot_key_hashes = find_hot_keys(facts_df if counted_in is None else counted_in, key)
    if not hot_key_hashes:
        return facts_df.join(lookup_df, key, how)
    n_salts = F.when(
        F.xxhash64(key).isin(hot_key_hashes),
        SALTS_PER_TASK * get_max_partitions(facts_df.sparkSession),
    ).otherwise(1)
    salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(*salt_cols), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def join_on_nullable_key(
    stocks_df: DataFrame, right_df: DataFrame, key: str
) -> DataFrame:
    """Left join on a key that may be null for many stocks, salting null keys by ticker to avoid a skewed partition."""
    salted_df = stocks_df.withColumn("_salt", F.hash(F.coalesce(key, "ticker")))
    return salted_df.join(
        right_df.withColumn("_salt", F.hash(key)), [key, "_salt"], "left"
    ).drop("_salt")


def first_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in the given order, plus ``extra_aggs`` computed over all of the key's rows.

    Unlike a window function, this reduces large groups with map-side partial aggregation.
    """
    value_cols = [name for name in df.columns if name != key]
    first_rows_df = df.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first"),
        *extra_aggs,
    )
    return first_rows_df.select("*", "_first.*").drop("_first")


def _assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into evenly sized blocks, whatever the value distribution, and add the id as ``_block``.

    Range boundaries are sampled, so the result is materialized to give every consumer the same boundaries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )


def _with_block_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column | str], Column],
    value: Column,
) -> DataFrame:
    """Add aggregates of ``value`` over preceding blocks, the current block and the whole group.

    ``_earlier`` covers the group's preceding blocks, ``_so_far`` the current block up to and including the row, and
    ``_whole`` the entire group. ``_block`` must be non-decreasing in ``order_by`` order. Each window partition holds at
    most one block's rows or one row per block.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_aggs_df = (
        df.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_own"))
        .select(
            *keys,
            "_block",
            agg_func("_own").over(preceding_window).alias("_earlier"),
            agg_func("_own").over(Window.partitionBy(*keys)).alias("_whole"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(block_aggs_df, [*keys, "_block"]).withColumn(
        "_so_far", agg_func(value).over(running_window)
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number within each group. ``order_by`` must have no ties."""
    counts_df = _with_block_aggregates(
        _assign_range_blocks(df, [*keys, *order_by]), keys, order_by, F.sum, F.lit(1)
    )
    return counts_df.select(
        *df.columns,
        F.expr("int(coalesce(_earlier, 0) + _so_far - 1)").alias(output_col),
    )


def with_running_min(
    df: DataFrame, output_col: str, value: Column, keys: Sequence[str], index_col: str
) -> DataFrame:
    """Add the running minimum of each group's non-null values, ordered by a numeric ``index_col`` unique within it."""
    blocks_df = df.withColumn(
        "_block", F.floor(F.col(index_col) / HOT_KEY_ROW_THRESHOLD)
    )
    minimums_df = _with_block_aggregates(blocks_df, keys, [index_col], F.min, value)
    return minimums_df.select(
        *df.columns, F.least("_earlier", "_so_far").alias(output_col)
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values, with counts of rows ``equal`` to and ``below`` each one.

    ``total`` is the number of non-null values in the group.
    """
    value_counts_df = (
        df.where(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"))
    )
    cumulative_df = _with_block_aggregates(
        _assign_range_blocks(value_counts_df, [*keys, value_col]),
        keys,
        [value_col],
        F.sum,
        F.col("equal"),
    )
    below_expr = "coalesce(_earlier, 0) + _so_far - equal AS below"
    return cumulative_df.selectExpr(
        *keys, value_col, "equal", below_expr, "_whole AS total"
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute each group's exact median without moving all of its values to a single partition."""
    middle_df = compute_value_ranks(df, keys, value_col).where(
        "below <= total div 2 AND below + equal > (total - 1) div 2"
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
