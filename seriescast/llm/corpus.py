"""Helpers for reading corpus tables, building document keys, nesting rows and deterministic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY_COLUMNS = ["doc", "digest"]
_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign an evaluation fold by hashing ``doc_id``. Documents without an id get null and belong to no fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def build_doc_key() -> list[Column]:
    """Build a non-null composite key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text are the same document. Rows with the same id but different text are distinct.
    """
    digest = F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text")
    return [
        F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL)).alias("doc"),
        digest.alias("digest"),
    ]


def nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``row`` struct alongside its document key, to avoid collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *build_doc_key())


def unnest_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing the given ``columns``."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct expression only once."""
    nested_df = df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    return unnest_rows(
        nested_df,
        **{
            name: F.col("result")[name]
            for name in nested_df.schema["result"].dataType.names
        },
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1), so sampling is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**52)) / 2**52


def bounded_sample(df: DataFrame, max_rows: int, *hash_cols: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hash. Tasks pre-filter their rows, so few surplus rows reach the limit."""
    fraction = 1.2 * max_rows / max(df.count(), 1)
    return (
        df.where(uniform(*hash_cols) < fraction)
        .orderBy(uniform(*hash_cols))
        .limit(max_rows)
    )
