"""Read and write directories of raw text files as DataFrames, for data that is not yet stored in a table.

Spark's file sources skip empty files and names that start with '_' or '.', but an empty download or param is
meaningful. Tasks therefore list and read these directories directly through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)
_LISTING_SPARK_SCHEMA = "path string, modified_at timestamp, is_file boolean"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a glob on any file system Spark can read."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in statuses or [])


def _resolve_arrow_path(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark directory path to an Arrow file system and path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    scheme, host = urlsplit(uri)[:2]
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
    )
    return filesystem, base_path.rstrip("/") + uri.removeprefix(
        f"{scheme}:"
    ).removeprefix(f"//{host}")


def write_tree(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to its ``file_path`` under ``folder``, unless the ``FOLDER.done`` marker exists.

    Each file is written in full, so a retried task does not duplicate lines.
    """
    filesystem, root = _resolve_arrow_path(files_df.sparkSession, folder)

    def write_file(path: str, body: str) -> None:
        filesystem.create_dir(path.rpartition("/")[0])
        with filesystem.open_output_stream(path, compression=None) as file:
            file.write(body.encode())

    if not filesystem.get_file_info(marker := f"{root}.done").is_file:
        partitioned_df = files_df.select("file_path", "body").repartition(
            get_max_partitions(files_df.sparkSession), "file_path"
        )
        partitioned_df.foreach(
            lambda row: write_file(f"{root}/{row.file_path}", row.body)
        )
        write_file(marker, "")


def _read_tree(spark: SparkSession, folder: str, path_pattern: str) -> DataFrame:
    """Read the files whose relative path matches a regex, materializing the result so they are read only once."""
    filesystem, root = _resolve_arrow_path(spark, glob_paths(spark, folder)[0])

    def expand_directories(listing_df: DataFrame, recursive: bool) -> DataFrame:
        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["is_file"]).cast(_LISTING_ARROW_SCHEMA)
                for entry in batch.to_pylist():
                    if not entry["is_file"]:
                        file_infos = filesystem.get_file_info(
                            fs.FileSelector(entry["path"], recursive=recursive)
                        )
                        rows = [
                            (info.path, info.mtime, info.is_file) for info in file_infos
                        ]
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, pa.struct(_LISTING_ARROW_SCHEMA))
                        )

        return listing_df.mapInArrow(
            list_directories, _LISTING_SPARK_SCHEMA
        ).repartition(get_max_partitions(spark), "path")

    def read_file(path: str) -> bytes:
        with filesystem.open_input_file(path) as file:
            return file.read()

    @F.arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    # Repartition after listing each of the top two levels, so no single task lists a large experiment's entire tree.
    listing_df = spark.createDataFrame([(root, None, False)], _LISTING_SPARK_SCHEMA)
    for recursive in (False, False, True):
        listing_df = expand_directories(listing_df, recursive)
    file_path = F.substr("path", F.lit(len(root) + 2))
    files_df = listing_df.where(F.col("is_file") & file_path.rlike(path_pattern))
    body = read_files("path").cast("string").alias("body")
    return materialize(
        files_df.select(file_path.alias("file_path"), "modified_at", body)
    )


def read_run_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read a run store directory as the ``store_files`` table, excluding run artifacts."""
    return _read_tree(spark, folder, r"\A(?![^/]+/[^/]+/artifacts/)")


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``TICKER/*.csv`` files as the ``bar_files`` table, using the modification time as ``fetched_at``."""
    return _read_tree(spark, folder, r"\A[^/]+/[^/]+\.csv\z").select(
        F.xxhash64("file_path", "modified_at").alias("file_id"),
        F.substring_index("file_path", "/", 1).alias("ticker"),
        F.col("modified_at").alias("fetched_at"),
        "body",
    )
