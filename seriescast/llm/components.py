"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm.groups import with_group_aggregates


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component, given an edge list of two integer columns.

    Root nodes are omitted from the output. Each iteration is checkpointed, so executor loss only recomputes the current
    iteration.
    """
    edges_df = materialize(_canonicalize_edges(pairs_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "root")


def _canonicalize_edges(pairs_df: DataFrame) -> DataFrame:
    ordered_df = pairs_df.select(
        F.greatest(*pairs_df.columns).alias("high"),
        F.least(*pairs_df.columns).alias("low"),
    )
    return ordered_df.where("high != low").distinct()


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    adjacency_df = with_group_aggregates(
        _symmetrize_edges(edges_df),
        ["node"],
        ["neighbour"],
        F.min("neighbour").alias("smallest"),
    )
    return _canonicalize_edges(
        adjacency_df.where("neighbour > node").select(
            "neighbour", F.least("node", "smallest").alias("smallest")
        )
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    adjacency_df = with_group_aggregates(
        edges_df, ["high"], ["low"], F.min("low").alias("smallest")
    )
    return _canonicalize_edges(
        adjacency_df.selectExpr("if(low = smallest, high, low) AS node", "smallest")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    nodes_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return nodes_df.where("smallest < node AND degree > 1").isEmpty()
