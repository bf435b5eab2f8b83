"""SentencePiece tokenization as a Viterbi search for the lattice path with the highest sum of piece scores.

Unigram models are defined this way. BPE models use the same search with one extra constraint: a sequence of pieces is
the BPE encoding of its text if and only if every adjacent pair is the encoding of its own text (Berglund and van der
Merwe, 2023). Rejecting all other pairs leaves exactly one path.
"""

from __future__ import annotations

import math
import re
import sys
from array import array
from collections.abc import Iterator, MutableSequence, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from seriescast.llm.tasks import MemoCache, decoded

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Unicode noncharacter used as a placeholder for out-of-vocabulary characters. No piece spans it.
GAP = chr(0xFFFF)
UNKNOWN_PENALTY = 10
PAIR_CACHE_SIZE = 600_000

# Model protobuf constants: the trainer_spec and model_type field numbers, and two model_type enum values.
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2


class Lattice:
    """A model's vocabulary, with the forward pass and backtrace of the Viterbi search.

    ``may_follow`` is keyed by two piece ids and ``next_state`` by a state and a code point, both packed as
    ``left << 32 | right``. A state represents the longest suffix of the input so far that is a prefix of some piece.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        trainer_spec = b"".join(
            value
            for field_number, value in _iter_protobuf_fields(model)
            if field_number == _TRAINER_SPEC
        )
        model_type = dict(_iter_protobuf_fields(trainer_spec)).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        self.is_bpe = model_type == _BPE
        self.unknown = processor.unk_id()
        all_ids = range(len(processor))
        special_checks = (
            processor.is_unknown,
            processor.is_control,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            i
            for i in all_ids
            if not any(is_special(i) for is_special in special_checks)
        ]
        self.pieces = {i: processor.id_to_piece(i) for i in normal_ids} | {
            self.unknown: GAP
        }
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.scores = np.array([processor.get_score(i) for i in all_ids])
        self.scores[self.unknown] = self.scores[normal_ids].min() - UNKNOWN_PENALTY
        self.sizes = np.array([len(self.pieces.get(i, "")) for i in all_ids])
        self.longest = int(self.sizes.max())
        self.is_known = np.zeros(sys.maxunicode + 1, bool)
        self.is_known[
            [ord(self.pieces[i]) for i in normal_ids if self.sizes[i] == 1]
        ] = True

        piece_to_id = {piece: i for i, piece in self.pieces.items()}
        automaton = ahocorasick.Automaton()
        score_of = {piece: float(self.scores[i]) for piece, i in piece_to_id.items()}
        for piece, i in piece_to_id.items():
            automaton.add_word(piece, (i, len(piece), score_of[piece]))
        automaton.make_automaton()
        self.occurrences = automaton.iter
        is_valid_pair = (
            partial(_is_valid_bpe_pair, self.pieces, score_of)
            if self.is_bpe
            else lambda _: True
        )
        self.may_follow = MemoCache(is_valid_pair, PAIR_CACHE_SIZE)

        prefixes = sorted(
            {piece[:n] for piece in piece_to_id for n in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: i for i, prefix in enumerate(prefixes)}
        self.next_state = MemoCache(
            lambda key: _find_longest_suffix_id(
                prefixes[key >> 32] + chr(key % 2**32), prefix_to_state
            )
        )
        self.longest_ending = np.array(
            [_find_longest_suffix_id(prefix, piece_to_id) for prefix in prefixes]
        )
        self.next_shorter = np.array(
            [
                _find_longest_suffix_id(self.pieces.get(i, "")[1:], piece_to_id)
                for i in all_ids
            ]
        )

        # Safe split points: ASCII characters that occur in no multi-character piece and, in most models, word starts.
        mergeable_chars = {
            char for piece in piece_to_id if len(piece) > 1 for char in piece
        }
        self._stands_alone = np.array(
            [byte < 128 and chr(byte) not in mergeable_chars for byte in range(256)]
        )
        self._has_words = not any(SPACE in piece.lstrip(SPACE) for piece in piece_to_id)
        standalone_chars = re.escape(
            "".join(map(chr, np.flatnonzero(self._stands_alone)))
        )
        self.boundary = re.compile(
            f"[{standalone_chars}{GAP}]" + f"|(?<=[^{SPACE}]){SPACE}" * self._has_words
        )

    def normalize(self, text: bytes) -> str:
        """Decode the text and apply the model's normalization rules."""
        return self.processor.normalize(decoded(text))

    def pre_tokens(
        self, normalized_texts: list[str]
    ) -> tuple[np.ndarray, pa.StringArray]:
        """Split texts into pre-tokens (mostly words) at boundaries that no piece spans.

        Returns each text's offset into the flat array of pre-tokens, and that array.
        """
        encoded = [text.encode() for text in normalized_texts]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_boundary = np.zeros(len(data) + 1, bool)
        standalone_positions = np.flatnonzero(self._stands_alone[data])
        is_boundary[text_offsets] = is_boundary[standalone_positions] = is_boundary[
            standalone_positions + 1
        ] = True
        if self._has_words:
            first, second, third = SPACE.encode()
            space_positions = np.flatnonzero(
                (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
            )
            is_boundary[space_positions[np.diff(space_positions, prepend=-4) > 3]] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        return boundaries.searchsorted(text_offsets), pa.StringArray.from_buffers(
            len(boundaries) - 1, *map(pa.py_buffer, (boundaries, data))
        )

    def masked(self, text: str) -> str:
        """Replace each out-of-vocabulary character with ``GAP``."""
        return text.translate(
            {
                code_point: GAP
                for code_point in map(ord, set(text))
                if not self.is_known[code_point]
            }
        )

    def best_path(self, text: str) -> bytes:
        """Encode normalized text and return its piece ids as packed 32-bit integers."""
        best_scores = array("d", [-math.inf]) * (len(text) + 1)
        backpointers = array("i", [self.unknown]) * (len(text) + 1)
        best_scores[0] = 0
        self.forward(self.masked(text), best_scores, backpointers, 0, len(text))
        return self.backtrace(text, backpointers, 0, len(text))

    def forward(
        self,
        masked_text: str,
        best_scores: MutableSequence,
        backpointers: MutableSequence,
        start: int,
        stop: int,
    ) -> None:
        """Run the Viterbi forward pass in place for prefix lengths in ``(start, stop]``.

        ``best_scores`` and ``backpointers`` (the id of the last piece) are indexed by prefix length. The scores to be
        computed must be initialized to negative infinity. Ties are broken in favor of the longer last piece.
        """
        for end, (piece_id, length, score) in self.occurrences(
            masked_text, max(start - self.longest, 0), stop
        ):
            if end >= start:
                end += 1
                score += best_scores[end - length]
                if (
                    score > best_scores[end]
                    and self.may_follow[backpointers[end - length] << 32 | piece_id]
                ):
                    best_scores[end] = score
                    backpointers[end] = piece_id

    def backtrace(
        self, text: str, backpointers: Sequence[int], start: int, end: int
    ) -> bytes:
        """Return the piece ids on the path from ``start`` to ``end`` as packed 32-bit integers.

        Unknown characters use byte fallback if the model supports it.
        """
        ids = []
        while end > start:
            piece_id = backpointers[end]
            if piece_id == self.unknown and self.byte_ids[0] != self.unknown:
                ids += [
                    self.byte_ids[byte] for byte in reversed(text[end - 1].encode())
                ]
            else:
                ids.append(piece_id)
            end -= len(self.pieces[piece_id])
        return array("i", ids[::-1]).tobytes()


def _is_valid_bpe_pair(
    pieces: dict[int, str], score_of: dict[str, float], pair: int
) -> bool:
    """Check whether applying BPE merges to the characters of two pieces reproduces those two pieces."""
    left = pieces[pair >> 32]
    right = pieces[pair % 2**32]
    symbols = [*left, *right]
    while len(symbols) > 1:
        scores = [score_of.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])]
        if (best_score := max(scores)) == -math.inf:
            break
        i = scores.index(best_score)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols == [left, right]


def _find_longest_suffix_id(text: str, suffix_to_id: dict[str, int]) -> int:
    """Return the id of the longest suffix of ``text`` found in ``suffix_to_id``, or -1 if there is none."""
    while text and text not in suffix_to_id:
        text = text[1:]
    return suffix_to_id.get(text, -1)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        byte = message[position]
        position += 1
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]
