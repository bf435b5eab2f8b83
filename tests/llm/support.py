"""Helpers for building small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "doc",
    "digest",
    "salt",
    "result",
    "runs",
    "n",
    "evidence",
    "fingerprint",
    "rank",
    "a.b",
]
NAN, INF = float("nan"), float("inf")


def make_documents_df(spark, rows):
    """Build a DataFrame from texts, which get sequential IDs, or from ``(doc_id, text[, lang])`` tuples."""
    rows = [
        (*row, None)[:3] if isinstance(row, tuple) else (i, row, None)
        for i, row in enumerate(rows)
    ]
    schema = pa.struct({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, schema)))


def make_embeddings_df(spark, rows):
    """Build a DataFrame from ``(vec_id, embedding, label)`` tuples."""
    rows = [
        (i, vector.tolist() if isinstance(vector, np.ndarray) else vector, label)
        for i, vector, label in rows
    ]
    schema = pa.struct(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(rows, schema)))


def with_clashing_columns(df, *extra_columns):
    return df.withColumns(
        {
            name: F.create_map(F.lit("kept"), F.lit(1))
            for name in [*CLASHING_COLUMNS, *extra_columns]
        }
    )


def preserves_clashing_columns(rows):
    return all(row[name] == [("kept", 1)] for row in rows for name in CLASHING_COLUMNS)


def generate_text(n_words, seed=0, syllables="ka ro mi ten sul ba ve no ri pa lu den"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def capture_query_plans(job, monkeypatch, capsys):
    """Run a job and return the physical plans of its intermediate Parquet writes and its final result."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result = job()
    result.collect()
    result.explain()
    return capsys.readouterr().out


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
