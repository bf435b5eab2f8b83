"""Batched best-path search for pre-tokens, using dynamic programming over a prefix trie.

The forward score of a prefix does not depend on what follows, so it is computed once per trie node and shared by all
pre-tokens with that prefix. The trie is stored in arrays and built one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriescast.llm.lattice import Lattice
from seriescast.llm.tasks import MemoCache, split_text_chunks

CHARS_PER_TRIE = 4_000_000
# A longer pre-token would be the only one at its deeper trie levels, so it is tokenized individually instead.
# Pre-tokens with an unknown character use the same fallback.
MAX_TRIE_DEPTH = 64


class PrefixTrie:
    """A trie of distinct pre-tokens. ``counts`` holds each pre-token's token count, as stored at its terminal node."""

    def __init__(self, lattice: Lattice, words: pa.StringArray):
        order = pc.sort_indices(words).to_numpy().astype(np.int32)
        lengths = pc.utf8_length(words).to_numpy()[order]
        # Sorting makes words with a common prefix adjacent. Each word has a slot per prefix, including the empty one.
        joined = (
            " "
            + pc.binary_join(
                pa.ListArray.from_arrays([0, len(words)], words.take(order)), " "
            )[0].as_py()
        )
        chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        slots = np.cumsum(lengths + 1) - lengths - 1
        is_known = lattice.is_known[chars]
        is_known[slots] = True
        in_trie = np.logical_and.reduceat(is_known, slots) & (lengths <= MAX_TRIE_DEPTH)

        self._lattice = lattice
        self._node_at = np.zeros(len(chars), np.int32)
        self._best = np.zeros(len(chars))
        self._state, self._last, self._origin, self._n_tokens = np.zeros(
            (4, len(chars)), np.int32
        )
        self.n_nodes, self._last[0] = 1, lattice.unknown
        self._insert(chars, slots[in_trie], lengths[in_trie])

        self._terminal = np.zeros(len(words), np.int32)
        self._terminal[order] = self._node_at[slots + lengths]
        self._apart = {
            i: np.frombuffer(lattice.best_path(words[i].as_py()), np.int32)
            for i in order[~in_trie]
        }
        self.counts = self._n_tokens[self._terminal]
        self.counts[list(self._apart)] = list(map(len, self._apart.values()))

    def ids(self) -> pa.ListArray:
        """Return each pre-token's ids by backtracing from its terminal node."""
        end_offsets = np.cumsum(self.counts)
        ids = np.empty(self.counts.sum(), np.int32)
        nodes = self._terminal
        positions = end_offsets
        while (is_active := nodes > 0).any():
            nodes = nodes[is_active]
            positions = positions[is_active] - 1
            ids[positions], nodes = self._last[nodes], self._origin[nodes]
        for i, fallback_ids in self._apart.items():
            ids[end_offsets[i] - len(fallback_ids) : end_offsets[i]] = fallback_ids
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

    def _insert(
        self, chars: np.ndarray, slots: np.ndarray, n_remaining: np.ndarray
    ) -> None:
        while len(slots):
            parents, slots = self._node_at[slots], slots + 1
            is_new = np.diff(_pack_pair_keys(parents, chars[slots]), prepend=-1) != 0
            self._node_at[slots] = self.n_nodes - 1 + np.cumsum(is_new)
            nodes = self.n_nodes + np.arange(is_new.sum())
            self.n_nodes += len(nodes)
            transition_keys = _pack_pair_keys(
                self._state[parents[is_new]], chars[slots[is_new]]
            )
            self._state[nodes] = _lookup_cached(
                self._lattice.next_state, transition_keys
            )
            self._forward(nodes, slots[is_new])
            slots = slots[n_remaining > 1]
            n_remaining = n_remaining[n_remaining > 1] - 1

    def _forward(self, nodes: np.ndarray, slots: np.ndarray) -> None:
        """Select each node's best final piece, scored as the piece's score plus that of the ancestor it starts at."""
        lattice, self._best[nodes] = self._lattice, -np.inf
        pieces = lattice.longest_ending[self._state[nodes]]
        while len(nodes):
            origins = self._node_at[slots - lattice.sizes[pieces]]
            scores = self._best[origins] + lattice.scores[pieces]
            is_better = scores > self._best[nodes]
            if lattice.is_bpe:
                is_better &= (
                    _lookup_cached(
                        lattice.may_follow, _pack_pair_keys(self._last[origins], pieces)
                    )
                    > 0
                )
            updated_nodes = nodes[is_better]
            origins = origins[is_better]
            self._best[updated_nodes], self._last[updated_nodes] = (
                scores[is_better],
                pieces[is_better],
            )
            self._origin[updated_nodes], self._n_tokens[updated_nodes] = (
                origins,
                self._n_tokens[origins] + 1,
            )
            pieces = lattice.next_shorter[pieces]
            # A BPE model allows only one valid piece per node, so stop at the first match.
            is_active = (pieces >= 0) & ~(is_better & lattice.is_bpe)
            nodes = nodes[is_active]
            slots = slots[is_active]
            pieces = pieces[is_active]


class TrieBatch(NamedTuple):
    """Text chunks that share a trie, with their source ``rows`` and their pre-tokens as indices into the trie."""

    rows: list[int]
    offsets: np.ndarray
    pre_tokens: np.ndarray
    trie: PrefixTrie

    def n_tokens(self) -> np.ndarray:
        """Return the token count of each chunk."""
        return np.add.reduceat(
            self.trie.counts[self.pre_tokens], self.offsets[:-1], dtype=np.int64
        )


def iter_trie_batches(
    lattice: Lattice, normalized_texts: Iterable[str]
) -> Iterator[TrieBatch]:
    """Yield the texts in order, in size-bounded batches. Empty texts are skipped, and long ones may span batches."""
    row_indices, chunks, n_chars = [], [], 0
    for row_index, text in enumerate(normalized_texts):
        for chunk in filter(None, split_text_chunks(text, lattice.boundary)):
            row_indices.append(row_index)
            chunks.append(chunk)
            n_chars += len(chunk)
            if n_chars >= CHARS_PER_TRIE:
                yield _build_batch(lattice, row_indices, chunks)
                row_indices, chunks, n_chars = [], [], 0
    if row_indices:
        yield _build_batch(lattice, row_indices, chunks)


def _build_batch(
    lattice: Lattice, row_indices: list[int], chunks: list[str]
) -> TrieBatch:
    offsets, pre_tokens = lattice.pre_tokens(chunks)
    dict_encoded = pre_tokens.dictionary_encode()
    return TrieBatch(
        row_indices,
        offsets,
        dict_encoded.indices.to_numpy(),
        PrefixTrie(lattice, dict_encoded.dictionary),
    )


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _lookup_cached(cache: MemoCache, keys: np.ndarray) -> np.ndarray:
    dict_encoded = pa.array(keys).dictionary_encode()
    values = np.fromiter(
        map(cache.__getitem__, dict_encoded.dictionary.to_numpy().tolist()), np.int32
    )
    return values[dict_encoded.indices.to_numpy()]
