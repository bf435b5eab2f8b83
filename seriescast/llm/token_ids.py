"""Encode text as token ids using a ``tokenizers`` file, caching ids per distinct word when the tokenizer allows it."""

from __future__ import annotations

import codecs
import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seriescast.llm.tasks import MemoCache, split_text_chunks

# Configuration of tokenizers that lowercase the text, drop whitespace and never merge tokens across it.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}
_BYTE_CHARS = "".join(chr(_UNPRINTABLE.get(byte, byte)) for byte in range(256))

# "Plain" text is printable Latin-1: it is already NFC-normalized, and its letter, number and lowercase mappings are the
# same in every Unicode version. '<' is excluded because it may start a special token.
_NON_PLAIN_CHAR = re.compile("[^\t\n\r -;=-~¡-ÿ]")
_LATIN_1 = bytes(range(256)).decode("latin-1")
_NORMALIZATION_TABLE = re.sub("[\t\n\r]", " ", _LATIN_1.lower()).encode("latin-1")
_IS_LETTER = bytes(map(str.isalpha, _LATIN_1))
_PLAIN_PRE_TOKEN = re.compile(
    _PRE_TOKEN_PATTERN.replace(r"\p{L}", "a-zªµºß-öø-ÿ")
    .replace(r"\p{N}", "0-9²³¹¼-¾")
    .encode("latin-1")
)
_SPACE = re.compile(" ")


class TokenEncoder:
    """Callable that encodes each text as little-endian 32-bit token ids, without adding special tokens.

    Plain text is pre-tokenized here and its distinct segments go directly to the tokenizer's model, which avoids most
    of the cost.
    """

    def __init__(self, tokenizer_file: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_file)
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
            and all(
                re.fullmatch(r"<\S+", token["content"])
                for token in config["added_tokens"]
            )
        )
        self._tokenize = self._tokenizer.model.tokenize
        self._plain_parts, self._words = MemoCache(self._of_plain_part), MemoCache(
            self._of_word
        )

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._is_wordwise:
            return list(map(self._by_tokenizer, texts))
        plain_texts = [text for text in texts if not _NON_PLAIN_CHAR.search(text)]
        ids_by_text = dict(
            zip(
                plain_texts,
                self._of_plain_texts(list(map(_normalize_text, plain_texts))),
            )
        )
        return [
            ids_by_text[text] if text in ids_by_text else self._word_by_word(text)
            for text in texts
        ]

    def _of_plain_texts(self, texts: list[bytes]) -> list[bytes]:
        """Encode plain texts, splitting at spaces and after each run of letters, where a pre-token always ends."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_letter = np.frombuffer(data.translate(_IS_LETTER), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] | (
            np.frombuffer(data, np.uint8)[1:] == ord(" ")
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        dict_encoded = segments.dictionary_encode()
        distinct_segments = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(
            list(map(self._plain_parts.__getitem__, distinct_segments)), pa.binary()
        ).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets.searchsorted(text_offsets), ids), b""
        ).to_pylist()

    def _of_plain_part(self, segment: bytes) -> bytes:
        """Encode a plain text segment. Each pre-token is cached in its most common form, with one leading space."""
        word = segment[1:].decode("latin-1")
        if segment[:1] != b" " or not (
            word.isalpha() or _PLAIN_PRE_TOKEN.fullmatch(segment, 1)
        ):
            return b"".join(
                [
                    self._plain_parts[b" " + pre_token]
                    for pre_token in _PLAIN_PRE_TOKEN.findall(segment)
                ]
            )
        chars = (
            word
            if word.isascii()
            else codecs.charmap_decode(word.encode(), "strict", _BYTE_CHARS)[0]
        )
        return _pack_ids([token.id for token in self._tokenize(chars)])

    def _word_by_word(self, text: str) -> bytes:
        return b"".join(
            b"".join(map(self._words.__getitem__, chunk.split(" ")))
            for chunk in split_text_chunks(text, _SPACE)
        )

    def _of_word(self, word: str) -> bytes:
        return (
            self._by_tokenizer(word)
            if _NON_PLAIN_CHAR.search(word)
            else self._of_plain_part(_normalize_text(word))
        )

    def _by_tokenizer(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _normalize_text(text: str) -> bytes:
    return text.encode("latin-1").translate(_NORMALIZATION_TABLE)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
