"""SparkSession configuration tuned for the jobs. Job results do not depend on this configuration."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A codegen cache larger than the default 100 entries lets jobs and micro-batches reuse compiled classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(config: dict[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the library's defaults.

    Set the master, resource sizes and directories through ``config`` or ``spark-submit``.
    """
    return (
        SparkSession.builder.appName("seriescast")
        .config(map=DEFAULT_SPARK_CONFIG | (config or {}))
        .getOrCreate()
    )


@contextmanager
def defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping config keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
