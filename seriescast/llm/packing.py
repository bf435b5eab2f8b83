"""Split tokenized documents into pieces and pack them into as few training sequences as possible.

Only the length histogram is collected to the driver. The packing plan built from it assigns a slot to the n-th piece
of each length. Spark then numbers the pieces and joins them to the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm.corpus import unnest_rows
from seriescast.llm.groups import compute_salt
from seriescast.llm.packing_plan import SequenceGroup, plan_packing
from seriescast.llm.tasks import decoded, broadcast_factory, read_tokenizer, text_bytes
from seriescast.llm.token_ids import TokenEncoder

ID_BYTES = 4
TOKENIZE_BATCH_SIZE = 512
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENTS_SCHEMA = pa.schema(
    dict.fromkeys(
        ["planned", "first", "n", "per_sequence", "sequence_id", "offset"], pa.int64()
    )
)


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer: str = "word_bpe_49k.json",
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result only if it exceeds ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian 32-bit integers). Null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null id are kept.
    """
    get_encoder = broadcast_factory(
        docs.sparkSession, TokenEncoder, read_tokenizer(tokenizer)
    )
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), TOKENIZE_BATCH_SIZE):
                doc_ids, texts = (
                    batch.slice(offset, TOKENIZE_BATCH_SIZE).to_pydict().values()
                )
                rows = zip(doc_ids, get_encoder()(list(map(decoded, texts))))
                yield _to_record_batch(
                    [
                        piece
                        for doc_id, ids in rows
                        for piece in _iter_pieces(doc_id, ids + eos_bytes, capacity)
                    ],
                    _PIECES_SCHEMA,
                )

    texts_df = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    return texts_df.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row whose ``length`` is between 1 and ``capacity``.

    Sequence ids and offsets start at 0 and leave no gaps. Pieces of equal length are ordered by row hash, so the result
    does not depend on input order. Duplicate rows each get their own slot. Both columns are null for rows with a null
    or out-of-range length.
    """
    length_or_zero = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
    )
    hashable_cols = [
        F.col("row")[name]
        for name, dtype in pieces.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    rows_df = pieces.select(F.struct("*").alias("row"), length_or_zero.alias("length"))
    rows_df = materialize(
        rows_df.withColumn("draw", F.xxhash64(*hashable_cols))
    ).withColumn("part", compute_salt("draw"))

    # Number rows within salted buckets to avoid skew, because most pieces may have the same length.
    cumulative_window = Window.partitionBy("length").orderBy("part")
    bucket_counts_df = rows_df.groupBy("length", "part").count()
    bucket_counts_df = materialize(
        bucket_counts_df.withColumn(
            "n_before", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    piece_index = (
        F.col("n_before")
        + F.row_number().over(Window.partitionBy("length", "part").orderBy("draw"))
        - 1
    )
    numbered_df = rows_df.join(
        bucket_counts_df.hint("shuffle_hash"), ["length", "part"]
    ).select("row", "length", piece_index.alias("number"))

    histogram = dict(
        bucket_counts_df.where("length > 0")
        .groupBy("length")
        .agg(F.sum("count"))
        .collect()
    )
    plan = pa.Table.from_batches(
        [
            _to_record_batch(
                list(_iter_placements(plan_packing(histogram, capacity))),
                _PLACEMENTS_SCHEMA,
            )
        ]
    )
    # The plan is safe to broadcast: it has only a few rows per length, regardless of corpus size.
    plan_df = F.broadcast(pieces.sparkSession.createDataFrame(plan))
    slot_index = F.col("number") - F.col("first")
    assigned_df = numbered_df.join(
        plan_df,
        (F.col("length") == F.col("planned"))
        & (slot_index >= 0)
        & (slot_index < F.col("n")),
        "left",
    )
    return unnest_rows(
        assigned_df.withColumn("nth", slot_index),
        sequence_id=F.expr("sequence_id + nth div per_sequence"),
        offset=F.expr("offset + nth % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids``, ``offsets`` and ``doc_ids`` of its pieces."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.where(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.offset").alias("offsets"),
            F.col("pieces.doc_id").alias("doc_ids"),
        )
    )


def _iter_pieces(doc_id: int | None, ids: bytes, capacity: int) -> Iterator[tuple]:
    for piece_index, start in enumerate(range(0, len(ids) // ID_BYTES, capacity)):
        chunk = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
        yield doc_id, piece_index, start, len(chunk) // ID_BYTES, chunk


def _iter_placements(groups: list[SequenceGroup]) -> Iterator[tuple[int, ...]]:
    """Yield one row per group and length with the assigned range of piece indices and the slot of the first piece."""
    assigned_counts, sequence_id = {}, 0
    for group in groups:
        offset = 0
        for length, per_sequence in group.content:
            first_index = assigned_counts.get(length, 0)
            n_pieces = group.n_sequences * per_sequence
            yield length, first_index, n_pieces, per_sequence, sequence_id, offset
            assigned_counts[length] = first_index + n_pieces
            offset += length * per_sequence
        sequence_id += group.n_sequences


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
