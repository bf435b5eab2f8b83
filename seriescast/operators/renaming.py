"""Match experiments to stocks and compute their new names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.functions.naming import experiment_suffix, add_prefix
from seriescast.operators.skew import first_row_per_key, salted_join


def _match_experiments_to_stocks(
    experiments: DataFrame, stocks: DataFrame, searches: DataFrame
) -> DataFrame:
    """Match experiments to listed stocks by name suffix, falling back to their searches' ticker tag if it is unique."""
    stock_suffixes = stocks.select("ticker", experiment_suffix().alias("tail"))
    with_suffix = experiments.withColumn(
        "tail", F.get(F.split("experiment_name", "/", 2), 1)
    )
    suffix_matches = with_suffix.join(
        stock_suffixes.groupBy("tail").agg(F.min("ticker").alias("ticker")), "tail"
    )
    ticker_bounds = searches.groupBy("experiment_id").agg(
        F.min("ticker").alias("ticker"), F.max("ticker").alias("last")
    )
    single_ticker = (
        ticker_bounds.where("ticker = last").drop("last").join(stock_suffixes, "ticker")
    )
    tag_matches = experiments.join(suffix_matches, "experiment_id", "left_anti").join(
        single_ticker, "experiment_id"
    )
    return suffix_matches.withColumn("by_tag", F.lit(False)).unionByName(
        tag_matches.withColumn("by_tag", F.lit(True))
    )


def with_new_names(
    experiments: DataFrame, stocks: DataFrame, searches: DataFrame, prefix: str
) -> DataFrame:
    """Add ``ticker``, ``action`` and ``new_name`` to experiments; ``searches`` holds experiment IDs and ticker tags.

    On a name collision, prefer the experiment that already has the name, then a suffix match, then the newest.
    """
    if "/" in prefix.removesuffix("/"):
        raise ValueError(
            "A prefix cannot hold '/', since a name's tail begins after its first one."
        )
    candidates = materialize(
        _match_experiments_to_stocks(experiments, stocks, searches).withColumn(
            "wanted", add_prefix(prefix, F.col("tail"))
        )
    )
    needs_rename = F.col("experiment_name") != F.col("wanted")
    order_by = [needs_rename, "by_tag", -F.unix_micros("creation_ts"), "experiment_id"]
    name_owners = first_row_per_key(candidates, "wanted", order_by).selectExpr(
        "wanted", "experiment_id AS holder"
    )
    resolved = salted_join(
        candidates.select("experiment_id", "ticker", "wanted"),
        name_owners,
        "wanted",
        ["experiment_id"],
    )
    action = (
        F.when(F.isnull("ticker"), "unmatched")
        .when(F.col("holder") != F.col("experiment_id"), "superseded")
        .when(needs_rename, "renamed")
        .otherwise("kept")
    )
    with_action = experiments.join(resolved, "experiment_id", "left").withColumn(
        "action", action
    )
    return with_action.withColumn(
        "new_name", F.expr("if(action = 'renamed', wanted, experiment_name)")
    )
