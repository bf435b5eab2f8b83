"""Skew-resistant group aggregates, attached to each row with a salted join so no task holds an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALTS = 1024


def compute_salt(*columns: Column | str) -> Column:
    """Hash the columns to a salt in [0, ``NUM_SALTS``)."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-group aggregates to each row, keeping only groups that have non-null keys and satisfy ``having``.

    Groups are aggregated map-side and joined back on key and salt. Aggregates are replicated only to the salts present
    in their group, so small groups add no overhead and hot keys need not be detected up front. They are never
    broadcast: there can be as many groups as rows, and Spark's size estimate ignores ``explode``.
    """
    salted_df = df.withColumn("salt", compute_salt(*salt_cols))
    agg_df = salted_df.groupBy(*keys).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    if having is not None:
        agg_df = agg_df.where(having)
    return salted_df.join(
        agg_df.withColumn("salt", F.explode("salt")).hint("merge"), [*keys, "salt"]
    ).drop("salt")
