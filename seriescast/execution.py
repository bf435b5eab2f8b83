"""Helpers for partitioning, checkpointing, caching and running Spark actions concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriescast.session import defaults

# Target input size per task in a compute-heavy stage, roughly one million bars in Parquet.
BYTES_PER_TASK = 16 * 2**20


def get_max_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalescing, with a minimum of one per core."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for a compute-heavy stage from the optimiser's size statistics.

    The count is rounded up to a multiple of the number of cores, then capped at ``get_max_partitions``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return min(
        n_cores * (size_bytes // (n_cores * BYTES_PER_TASK) + 1),
        get_max_partitions(rows.sparkSession),
    )


def repartition_by_key(
    rows: DataFrame, key: str, size_reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition by key with an explicit partition count, so AQE does not coalesce a small but compute-heavy stage.

    Windows, aggregations and joins on the same key reuse this partitioning and need no further shuffle. Spark estimates
    a join's size as the product of its sides, so pass the larger side as ``size_reference_df`` for joined input.
    """
    return rows.repartition(
        estimate_num_partitions(
            rows if size_reference_df is None else size_reference_df
        ),
        key,
    )


def new_checkpoint_path(spark: SparkSession) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor reaches and which outlives any of them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seriescast-")
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/seriescast-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Checkpoint a DataFrame as Parquet and read it back, so it is computed once and survives executor loss."""
    spark = rows.sparkSession
    path = new_checkpoint_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context, preserving its lineage, so several writes can reuse it."""
    # Without this, Spark does not coalesce a cached plan's final shuffle, and each table gets one file per partition.
    with defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers or len(actions)) as pool:
        return list(pool.map(lambda action: action(), thread_targets))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)
