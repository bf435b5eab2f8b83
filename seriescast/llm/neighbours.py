"""Nearest-neighbour search using randomly rotated one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred on the corpus mean, rotated, and indexed as its sign bits plus two scalars that make inner
product estimates unbiased and provide an error bound. A search computes exact distances only for the candidates that
the bound cannot prune.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions
from seriescast.llm.corpus import expand_struct
from seriescast.llm.vectors import as_matrix, is_valid_embedding

QUERY_BITS = 4
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class Quantizer(NamedTuple):
    """A one-bit quantizer defined by the corpus mean and a random rotation with one output dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's sign bits as 64-bit words, distance from the centre, and cosine similarity to its code."""
        rotated = (vectors - self.centre) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        code_projection = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        alignment = np.divide(
            code_projection, radius, out=np.ones_like(radius), where=radius > 0
        )
        return (
            np.packbits(rotated > 0, axis=1).view(np.int64),
            radius,
            np.minimum(alignment, 1),
        )

    def estimate(
        self,
        query: np.ndarray,
        codes: np.ndarray,
        radius: np.ndarray,
        alignment: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances to the query and their standard errors. ``codes`` has one column per vector."""
        rotated = (query - self.centre) @ self.rotation
        n_bits = len(rotated)
        min_value = rotated.min()
        squared_norm = rotated @ rotated
        step = np.ptp(rotated) / (2**QUERY_BITS - 1)
        quantized = np.rint((rotated - min_value) / (step or 1)).astype(np.uint8)
        masked_sum = min_value * np.bitwise_count(codes).sum(axis=0)
        for bit in range(QUERY_BITS):
            bit_plane = np.packbits(quantized >> bit & 1).view(np.uint64)
            masked_sum += (
                step * 2**bit * np.bitwise_count(codes & bit_plane[:, None]).sum(axis=0)
            )
        inner_product = (
            2 * masked_sum - min_value * n_bits - step * quantized.sum()
        ) / math.sqrt(n_bits)
        std_error = np.sqrt(
            (1 - alignment**2) * squared_norm / (n_bits - 1) + step**2 / 12
        )
        scale = 2 * radius / alignment
        return radius**2 + squared_norm - scale * inner_product, scale * std_error


class VectorIndex(NamedTuple):
    """Materialized rows of ``vec_id``, ``embedding``, ``code``, ``radius`` and ``alignment``, with their quantizer."""

    rows: DataFrame
    quantizer: Quantizer


def build_index(vectors: DataFrame, min_bits: int = 256, seed: int = 0) -> VectorIndex:
    """Build an index that encodes each vector with one bit per dimension and at least ``min_bits`` bits.

    Drops rows with a null id, and vectors that are null, are zero, contain null or non-finite components, or differ
    from the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    valid_df = materialize(_deduplicate_vectors(vectors))
    length_counts_df = valid_df.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts_df.orderBy(F.desc("count"), "length").first()
    n_dimensions = most_common.length if most_common else 1
    valid_df = valid_df.where(F.size("embedding") == n_dimensions)
    means = dict(
        valid_df.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col").cast("float"))
        .collect()
    )
    n_bits = 64 * math.ceil(max(n_dimensions, min_bits) / 64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, n_dimensions))
    )
    quantizer = Quantizer(
        np.array([means.get(i, 0.0) for i in range(n_dimensions)]), rotation.T
    )

    @F.arrow_udf("code array<long>, radius double, alignment double")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes, radius, alignment = quantizer.encode(as_matrix(embeddings))
        return pa.StructArray.from_arrays(
            [list(codes), radius, alignment], ["code", "radius", "alignment"]
        )

    return VectorIndex(
        materialize(expand_struct(valid_df, encode("embedding"))), quantizer
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    margin: float = 3.0,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each query, excluding the vector with the query's own id.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance. Ties are broken by the
    smaller id. Queries are filtered and deduplicated by the same rules as indexed vectors. A vector is pruned only if
    its estimate exceeds the top-k distance threshold by more than ``margin`` standard errors. Query blocks and index
    shards of about ``tile_rows`` rows each are cogrouped into tiles, so neither side has to fit on one machine.
    """
    quantizer = index.quantizer
    queries = _deduplicate_vectors(queries).where(
        F.size("embedding") == len(quantizer.centre)
    )
    queries = materialize(queries.toDF("query_id", "query"))
    n_blocks, n_shards = (
        max(1, math.ceil(df.count() / tile_rows)) for df in (queries, index.rows)
    )
    n_partitions = min(
        4 * n_blocks * n_shards, get_max_partitions(queries.sparkSession)
    )

    def group_by_tile(
        df: DataFrame,
        key_col: str,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash(key_col), F.lit(n_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated_df.repartition(n_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    query_blocks = group_by_tile(
        queries, "query_id", "block", n_blocks, "shard", n_shards
    )
    index_shards = group_by_tile(
        index.rows, "vec_id", "shard", n_shards, "block", n_blocks
    )
    candidates_df = query_blocks.cogroup(index_shards).applyInArrow(
        lambda block, shard: _search_tile(block, shard, quantizer, k, margin),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.where(F.isnotnull("vec_id") & is_valid_embedding())
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, quantizer: Quantizer, k: int, margin: float
) -> pa.Table:
    if not (len(block) and len(shard)):
        return _NEIGHBOURS_SCHEMA.empty_table()
    ids, radius, alignment = (
        shard[name].to_numpy() for name in ("vec_id", "radius", "alignment")
    )
    vectors = as_matrix(shard["embedding"])
    codes = np.ascontiguousarray(as_matrix(shard["code"], np.uint64).T)
    results = []
    for query_id, query in zip(block["query_id"].to_numpy(), as_matrix(block["query"])):
        estimates, std_errors = quantizer.estimate(query, codes, radius, alignment)
        # Take k + 1 candidates, because the query's own row may be one of them.
        shortlist = np.argpartition(estimates, min(k, len(ids) - 1))[: k + 1]
        is_candidate = (
            estimates - margin * std_errors
            <= np.square(vectors[shortlist] - query).sum(axis=1).max()
        )
        is_candidate[shortlist] = True
        rerank_indices = np.flatnonzero(is_candidate & (ids != query_id))
        distances = np.sqrt(np.square(vectors[rerank_indices] - query).sum(axis=1))
        top_k = np.lexsort((ids[rerank_indices], distances))[:k]
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[rerank_indices[top_k]],
                distances[top_k],
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOURS_SCHEMA
    )
