"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components.

Identical vectors are deduplicated before hashing and comparison. Large buckets are split into tiles of bounded size.
Each tile emits one row per matched vector, with its match count and local component, so pairs are never materialised
as rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions
from seriescast.llm.components import connected_components
from seriescast.llm.groups import compute_salt, with_group_aggregates
from seriescast.llm.vectors import as_matrix, is_valid_embedding

_LINKS_SCHEMA = pa.schema(
    {"original": pa.int64(), "n_near": pa.int64(), "local_root": pa.int64()}
)


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    false_negative_rate: float = 1e-6,
    tile_rows: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning one row per ``vec_id``.

    The output has ``n_links`` (the number of matches), ``component_id`` (the smallest id in the connected component)
    and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Two vectors match if their cosine similarity is at least ``threshold`` and, if ``within`` is set, they have the same
    non-null value in that column. The number of hash tables is chosen so that a pair at the threshold is missed with
    probability at most ``false_negative_rate``.

    Null vectors, zero vectors and vectors with null or non-finite elements never match, nor do vectors of different
    dimensions. Rows with a null id are dropped. Duplicate ids are reduced to their smallest valid vector.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    scope = F.col(within) if within else F.lit(0)
    value = F.when(
        is_valid_embedding() & scope.isNotNull(),
        F.struct(F.col("embedding"), scope.alias("scope")),
    )
    df = vectors_df.where(F.isnotnull("vec_id")).select(
        F.col("vec_id").cast("long"), value.alias("value")
    )
    df = materialize(
        df.groupBy("vec_id")
        .agg(F.min("value").alias("value"))
        .select("vec_id", "value.*")
    )

    valid_df = df.where(F.isnotnull("embedding")).withColumn(
        "salt", compute_salt("vec_id")
    )
    distinct_df = materialize(
        valid_df.groupBy("scope", "embedding").agg(
            F.min("vec_id").alias("original"),
            F.count("*").alias("n_copies"),
            F.collect_set("salt").alias("salt"),
        )
    )
    # Use a few more bits than needed for one bucket per vector, so random collisions stay rare at any scale.
    n_bits = min(distinct_df.count().bit_length() + 2, 62)
    n_tables = num_hash_tables(threshold, n_bits, false_negative_rate)
    hashed_df = materialize(
        distinct_df.select(
            "original", "n_copies", "embedding", _lsh_buckets(n_tables, n_bits, seed)
        )
    )
    verified_df = _build_tiles(hashed_df, tile_rows).mapInArrow(
        lambda batches: _verify_tiles(batches, threshold),
        "original long, n_near long, local_root long",
    )
    matches_df = materialize(verified_df)

    roots_df = connected_components(matches_df.select("original", "local_root")).toDF(
        "original", "root"
    )
    match_counts_df = matches_df.groupBy("original").agg(
        F.sum("n_near").alias("n_near")
    )
    components_df = distinct_df.join(match_counts_df, "original", "left").join(
        roots_df, "original", "left"
    )
    members_df = valid_df.join(
        components_df.withColumn("salt", F.explode("salt")),
        ["scope", "embedding", "salt"],
    ).selectExpr(
        "vec_id",
        "n_copies - 1 + coalesce(n_near, 0) AS n_links",
        "coalesce(root, original) AS component_id",
    )
    invalid_df = df.where(F.isnull("embedding")).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return members_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def num_hash_tables(threshold: float, n_bits: int, false_negative_rate: float) -> int:
    """Return the number of LSH tables needed to meet ``false_negative_rate`` at cosine similarity ``threshold``."""
    collision_prob = (1 - math.acos(threshold) / math.pi) ** n_bits
    return math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))


def _lsh_buckets(n_tables: int, n_bits: int, seed: int) -> Column:
    """Compute a vector's bucket in each LSH table from its scope, dimension and random-hyperplane signature."""

    @F.arrow_udf("array<long>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        dims = np.asarray(embeddings.value_lengths())
        signatures = np.zeros((len(dims), n_tables), np.int64)
        for dim in np.unique(dims):
            matrix = as_matrix(embeddings.filter(dims == dim))
            rng = np.random.default_rng(seed)
            for table in range(n_tables):
                sign_bits = matrix @ rng.standard_normal((dim, n_bits)) > 0
                signatures[dims == dim, table] = sign_bits @ (1 << np.arange(n_bits))
        return pa.array(list(signatures))

    buckets = F.transform(
        compute_signatures("embedding"),
        lambda bits, table: F.xxhash64("scope", F.size("embedding"), table, bits),
    )
    return buckets.alias("buckets")


def _build_tiles(hashed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Split buckets into blocks and return one row per block pair, with the members of both. Skip singleton buckets."""
    entries_df = hashed_df.select(
        "original", F.posexplode("buckets").alias("table", "bucket")
    )
    candidates_df = with_group_aggregates(
        entries_df,
        ["bucket"],
        ["original"],
        F.count("*").alias("n"),
        having=F.col("n") > 1,
    )
    n_blocks = F.ceil(F.col("n") / tile_rows)
    members_df = (
        candidates_df.join(hashed_df, "original")
        .withColumn("part", F.pmod(F.xxhash64("original"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumns(
            {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
        )
    )
    tile_keys = ["table", "bucket", "low", "high"]
    return (
        members_df.repartition(get_max_partitions(hashed_df.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(
            F.collect_list(
                F.struct("original", "n_copies", "part", "embedding", "buckets")
            ).alias("members")
        )
        .select(
            "table", "members", (F.col("low") == F.col("high")).alias("is_diagonal")
        )
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(
            batch["members"],
            batch["table"].to_pylist(),
            batch["is_diagonal"].to_pylist(),
        )
        results = [
            _verify_tile(members.values, table, is_diagonal, threshold)
            for members, table, is_diagonal in tiles
        ]
        if results:
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                schema=_LINKS_SCHEMA,
            )


def _verify_tile(
    members: pa.StructArray, table: int, is_diagonal: bool, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return the ids, match counts and local component roots of the vectors that have a match in this tile."""
    ids, n_copies, block_ids = (
        np.asarray(members.field(name)) for name in ("original", "n_copies", "part")
    )
    matrix = as_matrix(members.field("embedding"))
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = matrix @ matrix.T / np.outer(norms, norms) >= threshold
    adjacency &= ids[:, None] != ids if is_diagonal else block_ids[:, None] != block_ids
    if adjacency.any():
        # Count each pair only in the first table where it collides, to avoid double counting.
        for buckets in as_matrix(members.field("buckets"), np.int64).T[:table]:
            adjacency &= buckets[:, None] != buckets
    roots = ids
    while (
        (new_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = new_roots
    n_matches = adjacency @ n_copies
    return ids[n_matches > 0], n_matches[n_matches > 0], roots[n_matches > 0]
