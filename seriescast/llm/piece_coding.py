"""SentencePiece encoding and decoding, with large documents parallelized across tasks by a max-plus prefix scan.

A large document is split into chunks at arbitrary character offsets. The state at a chunk boundary is the piece that
covers the preceding character. Each chunk yields a transfer matrix of the best scores from every entry state to every
exit state. Matrix multiplication in the max-plus semiring is associative, so a prefix scan over these small matrices
finds the state at every boundary, and each chunk is then backtraced independently. Any other document is treated as a
single chunk with known boundary states.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions
from seriescast.llm.corpus import (
    DOC_KEY_COLUMNS,
    nest_rows,
    build_doc_key,
    unnest_rows,
    expand_struct,
)
from seriescast.llm.lattice import DEFAULT_MODEL, GAP, SPACE, Lattice
from seriescast.llm.prefix_trie import iter_trie_batches
from seriescast.llm.tasks import (
    MemoCache,
    apply_row_udf,
    apply_text_udf,
    broadcast_factory,
    read_tokenizer,
    text_bytes,
)


def encode(
    docs: DataFrame, model: str = DEFAULT_MODEL, chunk_chars: int = 16_384
) -> DataFrame:
    """Encode each text with a unigram or BPE model, adding ``ids`` and ``lossless`` (whether the text round-trips).

    The ids do not depend on ``chunk_chars``. Score ties are broken in favor of the path with longer pieces toward the
    end. A null text is treated as empty and yields no ids. An out-of-vocabulary character falls back to byte pieces or,
    if the model has none, to one unknown id. Duplicate rows and rows with a null id are encoded like any other.
    """
    get_codec = broadcast_factory(docs.sparkSession, PieceCodec, read_tokenizer(model))

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(
            (get_codec().normalize(text.as_py()) for text in texts), len(texts)
        )
        return pa.StructArray.from_arrays(
            [ids, pc.equal(get_codec().decode(ids), texts)], ["ids", "lossless"]
        )

    is_large = F.length(text_bytes()) >= 2 * chunk_chars
    large_docs = docs.where(is_large)
    encoded_large = nest_rows(large_docs).join(
        _scan(large_docs, get_codec, chunk_chars), DOC_KEY_COLUMNS
    )
    lossless = _decode_ids(F.col("ids"), get_codec) == F.col("row.text")
    encoded_small = expand_struct(docs.where(~is_large), encode_batch(text_bytes()))
    return encoded_small.union(
        unnest_rows(encoded_large, ids=F.col("ids"), lossless=lossless)
    )


def decode(df: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Decode each row's ``ids`` into ``text``.

    A null array yields null. Control ids produce no text, and null or out-of-range ids produce the unknown marker.
    """
    return df.withColumn(
        "text",
        _decode_ids(
            F.col("ids"),
            broadcast_factory(df.sparkSession, PieceCodec, read_tokenizer(model)),
        ),
    )


def _decode_ids(ids: Column, get_codec: Callable[[], PieceCodec]) -> Column:
    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return get_codec().decode(id_lists)

    return F.make_valid_utf8(decode_batch(ids).cast("string"))


def _scan(
    large_docs: DataFrame, get_codec: Callable[[], PieceCodec], chunk_chars: int
) -> DataFrame:
    """Return the ``ids`` of each distinct large document.

    Path search is distributed by chunk; only the prefix scan over a document's transfer matrices runs in a single task.
    """
    chunk_array = apply_text_udf(
        lambda text: get_codec().chunks(text, chunk_chars),
        "array<struct<text string, start int, stop int>>",
    )
    transfer = apply_row_udf(
        lambda chunk: Chunk(get_codec(), **chunk).transfer(),
        "scores array<array<double>>, ranks array<array<int>>",
        F.col("chunk"),
    )
    chunk_key = [*DOC_KEY_COLUMNS, "number"]
    chunks = materialize(
        large_docs.select(
            *build_doc_key(), F.posexplode(chunk_array).alias("number", "chunk")
        )
        .dropDuplicates(chunk_key)
        .repartition(get_max_partitions(large_docs.sparkSession), *chunk_key)
        .withColumn("transfer", transfer)
    )

    def collect_in_chunk_order(col_name: str) -> Column:
        return F.array_sort(
            F.collect_list(F.struct("number", col_name)),
            lambda a, b: a.number - b.number,
        )[col_name]

    states = apply_row_udf(
        boundary_states, "array<struct<entry int, exit int>>", F.col("transfers")
    )
    matrices = chunks.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_in_chunk_order("transfer").alias("transfers")
    )
    chunk_states = materialize(
        matrices.select(
            *DOC_KEY_COLUMNS, F.posexplode(states).alias("number", "states")
        )
    )

    @F.arrow_udf("array<int>")
    def backtrace_batch(batch: pa.Array, states: pa.Array) -> pa.Array:
        batch = [Chunk(get_codec(), **chunk.as_py()) for chunk in batch]
        rows = zip(
            batch,
            states.to_pylist(),
            get_codec().encode((chunk.middle for chunk in batch), len(batch)),
        )
        return pa.array(
            [
                chunk.backtrace(state["entry"], state["exit"], middle_ids.values)
                for chunk, state, middle_ids in rows
            ]
        )

    chunk_ids = chunks.join(chunk_states, chunk_key).select(
        *chunk_key, backtrace_batch("chunk", "states").alias("ids")
    )
    return chunk_ids.groupBy(*DOC_KEY_COLUMNS).agg(
        F.flatten(collect_in_chunk_order("ids")).alias("ids")
    )


def max_plus_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply two matrices in the max-plus semiring, where max replaces addition and addition replaces multiplication."""
    return (left[:, :, None] + right).max(axis=1)


def prefix_scores(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """Compute exclusive max-plus prefix products by combining adjacent pairs. The first matrix must have one row."""
    if len(matrices) == 1:
        return [np.zeros((1, 1))]
    pair_products = [
        max_plus_matmul(a, b) for a, b in zip(matrices[::2], matrices[1::2])
    ]
    prefixes = prefix_scores(pair_products + matrices[2 * len(pair_products) :])
    return [
        (
            max_plus_matmul(prefixes[i // 2], matrices[i - 1])
            if i % 2
            else prefixes[i // 2]
        )
        for i in range(len(matrices))
    ]


def boundary_states(transfers: list[dict]) -> list[tuple[int, int]]:
    """Return the entry and exit state of the best path for each chunk of a document."""
    matrices = [np.array(transfer["scores"]) for transfer in transfers]
    prefixes = prefix_scores(matrices)
    states = [int(max_plus_matmul(prefixes[-1], matrices[-1]).argmax())]
    for prefix, matrix, transfer in zip(
        prefixes[::-1], matrices[::-1], transfers[::-1]
    ):
        totals = prefix[0] + matrix[:, states[-1]]
        ranks = np.array(transfer["ranks"])[:, states[-1]]
        states.append(int(np.lexsort((ranks, -totals))[0]))
    return list(zip(states[:0:-1], states[-2::-1]))


class PieceCodec(Lattice):
    """A lattice that encodes whole texts to token ids and decodes them back."""

    def __init__(self, model: bytes):
        super().__init__(model)
        surfaces = {
            i: piece.replace(SPACE, " ").encode() for i, piece in self.pieces.items()
        }
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)} | {
            self.unknown: " ⁇ ".encode()
        }
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i in range(len(self.processor))]
        )

    def encode(self, normalized_texts: Iterable[str], n_texts: int) -> pa.ListArray:
        """Return the token ids of each text."""
        ids = [pa.array([], pa.int32())]
        token_counts = np.zeros(n_texts, np.int64)
        for batch in iter_trie_batches(self, normalized_texts):
            ids.append(batch.trie.ids().take(batch.pre_tokens).values)
            np.add.at(token_counts, batch.rows, batch.n_tokens())
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(token_counts)), pa.concat_arrays(ids)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to UTF-8 text, stripping the leading space added by normalization."""
        prefix = b" " if self.normalize(b"a").startswith(SPACE) else b""

        def decode_row(ids: np.ndarray) -> bytes:
            valid_ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self.unknown
            ).astype(np.int32)
            surfaces = self._surfaces.take(valid_ids)
            return (
                surfaces.buffers()[2][: surfaces.total_values_length]
                .to_pybytes()
                .removeprefix(prefix)
            )

        return pa.array(
            [
                decode_row(np.asarray(ids.values)) if ids.is_valid else None
                for ids in id_lists
            ],
            pa.binary(),
        )

    def chunks(self, text: bytes, chunk_chars: int) -> list[tuple[str, int, int]]:
        """Normalize the text and split it into ``(text, start, stop)`` chunks.

        Each chunk's text includes a margin of up to the longest piece on either side; ``start`` and ``stop`` are the
        chunk's offsets within that text.
        """
        normalized = self.normalize(text)
        chunk_chars = max(chunk_chars, self.longest)
        boundaries = [
            *range(0, max(len(normalized) - chunk_chars, 0) + 1, chunk_chars),
            len(normalized),
        ]
        margins = [min(boundary, self.longest) for boundary in boundaries]
        return [
            (
                normalized[start - margin : stop + self.longest],
                margin,
                margin + stop - start,
            )
            for start, stop, margin in zip(boundaries, boundaries[1:], margins)
        ]


class BoundaryState(NamedTuple):
    """A piece that covers the character before a chunk boundary."""

    start: int
    end: int
    piece: int
    score: float


class Chunk:
    """Best-path search within one chunk.

    Complete pre-tokens in the middle of the chunk are tokenized identically on every path and add a constant to every
    score. They are replaced with a gap placeholder, so only the two ends are searched once per state.
    """

    def __init__(self, codec: PieceCodec, text: str, start: int, stop: int):
        self.coder = codec
        self.middle = ""
        self.gap = None
        split_points = [
            match.start()
            for match in codec.boundary.finditer(
                text, start + codec.longest, stop - codec.longest
            )
        ]
        if len(split_points) > 1:
            self.middle = text[split_points[0] : split_points[-1]]
            self.gap = split_points[0]
            text, stop = (
                text[: split_points[0]] + GAP + text[split_points[-1] :],
                stop - len(self.middle) + 1,
            )
        self.text = text
        self.masked = codec.masked(text)
        self.stop = stop
        self.entries, self.exits = self._states(start), self._states(stop)

    def transfer(self) -> tuple[list[list[float]], list[list[int]]]:
        """Return the best score for each (entry, exit) pair and, per exit, the tie-breaking rank of each entry."""
        paths_by_entry = MemoCache(lambda entry: self._crossings(*entry))
        # For a unigram model, the result depends only on where the entry piece ends.
        rows = [
            paths_by_entry[state.end, state.piece if self.coder.is_bpe else 0]
            for state in self.entries
        ]
        tie_break_orders = [
            sorted(range(len(rows)), key=lambda i: rows[i][j][1])
            for j in range(len(self.exits))
        ]
        return [[score for score, _ in row] for row in rows], np.argsort(
            tie_break_orders
        ).T.tolist()

    def backtrace(
        self, entry_state: int, exit_state: int, middle_ids: pa.Array
    ) -> np.ndarray:
        """Return the ids from the entry piece (exclusive) to the exit piece (inclusive), splicing in ``middle_ids``."""
        entry_piece = self.entries[entry_state]
        exit_piece = self.exits[exit_state]
        _, last_pieces = self._forward(entry_piece.end, entry_piece.piece)
        last_pieces[exit_piece.end] = exit_piece.piece
        spans = (
            [(entry_piece.end, exit_piece.end)]
            if self.gap is None
            else [(entry_piece.end, self.gap), (self.gap + 1, exit_piece.end)]
        )
        span_ids = (
            self.coder.backtrace(self.text, last_pieces, *span) for span in spans
        )
        return np.frombuffer(middle_ids.to_numpy().tobytes().join(span_ids), np.int32)

    def _states(self, boundary: int) -> list[BoundaryState]:
        if boundary == 0:
            return [BoundaryState(0, 0, self.coder.unknown, 0.0)]
        offset = max(boundary - self.coder.longest, 0)
        occurrences = self.coder.occurrences(
            self.masked[offset : boundary + self.coder.longest]
        )
        states = (
            BoundaryState(offset + i + 1 - size, offset + i + 1, piece, score)
            for i, (piece, size, score) in occurrences
        )
        return sorted(state for state in states if state.start < boundary <= state.end)

    def _forward(self, position: int, piece: int) -> tuple[list[float], list[int]]:
        best_scores = [-math.inf] * (len(self.text) + 1)
        last_pieces = [piece] * (len(self.text) + 1)
        best_scores[position] = 0.0
        # Most states hit a dead end within a few pieces, so probe a short range before running the full pass.
        probe_end = min(position + 4 * self.coder.longest, self.stop)
        self.coder.forward(self.masked, best_scores, last_pieces, position, probe_end)
        if (
            probe_end < self.stop
            and max(best_scores[probe_end - self.coder.longest : probe_end + 1])
            > -math.inf
        ):
            self.coder.forward(
                self.masked, best_scores, last_pieces, probe_end, self.stop
            )
        return best_scores, last_pieces

    def _crossings(self, position: int, piece: int) -> list[tuple[float, list[int]]]:
        """Return, for each exit, the best score from one entry and that path's piece start offsets in reverse order."""
        best_scores, last_pieces = self._forward(position, piece)

        def trace_piece_starts(end: int) -> list[int]:
            path = [end]
            while path[-1] > position:
                path.append(path[-1] - len(self.coder.pieces[last_pieces[path[-1]]]))
            return path

        paths = MemoCache(trace_piece_starts)
        return [
            (
                (best_scores[state.start] + state.score, paths[state.start])
                if best_scores[state.start] > -math.inf
                and self.coder.may_follow[last_pieces[state.start] << 32 | state.piece]
                else (-math.inf, [])
            )
            for state in self.exits
        ]
