"""Tests for connected components, skew-resistant group aggregates and the memoization cache."""

import random

from pyspark.sql import functions as F

from seriescast.llm.components import connected_components
from seriescast.llm.groups import with_group_aggregates
from seriescast.llm.tasks import MemoCache
from tests.llm.support import reference_connected_components
from tests.support.tables import settings


def test_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(-20, 20)]
        + [(500, i) for i in range(100, 300)]
        + [(7000, 7000), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn("key", F.expr("if(id % 3 = 0, id, -1)"))
    with settings(spark, adaptive_enabled="false", autoBroadcastJoinThreshold="-1"):
        joined = with_group_aggregates(
            df, ["key"], ["id"], F.count("*").alias("n"), having=F.col("n") > 1
        )
        partition_counts = joined.groupBy(F.spark_partition_id(), "n").count().collect()
    assert {row.n for row in partition_counts} == {20_000} and sum(
        row["count"] for row in partition_counts
    ) == 20_000
    assert max(row["count"] for row in partition_counts) < 20_000 / 8 * 1.3


def test_memo_cache_respects_size_limit_and_retains_earliest_entries():
    cache = MemoCache(str.upper, limit=8)
    assert [cache[word] for word in "abcdefghijklmnopqrstuvwxyz"] == list(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    )
    assert cache["x" * 100] == "X" * 100 and "x" * 100 not in cache
    assert len(cache) <= 8 and "a" in cache
