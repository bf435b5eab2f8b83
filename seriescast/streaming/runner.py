"""Shared helpers for streaming jobs: idempotent micro-batches that can be replayed after a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriescast.execution import cached
from seriescast.session import defaults
from seriescast.sources.tables import Workspace

# State grows with the number of tickers and IDs, so keep it on disk instead of the heap unless the session overrides it.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class RunningStream:
    """Handle to a started streaming job. ``result()`` returns its table as of the last completed micro-batch."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.result()


def start(
    stream_df: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, str], object],
    read_result: Callable[[], DataFrame],
    every: str | None,
) -> RunningStream:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and a commit label.

    The label is an idempotency key. Spark replays an incomplete micro-batch after a restart with the same label, so
    writes that were already committed are skipped. Batch IDs restart from 0 with a new checkpoint, so the label also
    includes the checkpoint's query ID.
    """

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = workspace.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{name}-{query_id}-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_with_label)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with defaults(workspace.spark, STATE_STORE_CONFIG):
        return RunningStream(
            writer.start(checkpointLocation=f"{workspace.folder}/_checkpoints/{name}"),
            read_result,
        )


@contextmanager
def computed(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and fully evaluate a stateful micro-batch, so Spark can commit its state even if no write follows."""
    # A micro-batch can report an ordering on columns it lacks, which breaks caching. A projection clears the ordering.
    with cached(batch.withColumn("_projected", F.lit(True))) as cached_df:
        cached_df.write.format("noop").mode("append").save()
        yield cached_df.drop("_projected")
