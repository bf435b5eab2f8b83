"""Tests for token encoding, decoding and counting, checked against the SentencePiece library."""

import random
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from seriescast.llm import piece_coding, prefix_trie, queries, token_counts
from seriescast.llm.corpus import read_table
from seriescast.llm.lattice import DEFAULT_MODEL
from seriescast.llm.piece_coding import Chunk, PieceCodec, boundary_states
from seriescast.llm.tasks import read_tokenizer
from tests.llm.support import (
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import index_by_key, collect_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "tab\tline\r\n\x00",
    "日本語 😀 𓀀𓀀 ﬁn",
    "<s> <0x41>",
    "a" * 300,
    " " * 150,
]
EDGE_CASE_TEXTS += ["=-" * 90, chr(0xFFFF), "internationalization" * 12]


def make_unigram_model():
    """Return a serialized synthetic unigram model with byte fallback and few distinct scores, to force many ties."""

    def encode_field(number, payload):
        return bytes([number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score=0, kind=1):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )

    rng = random.Random(0)
    words = {
        rng.choice(["", "▁"]) + "".join(rng.choices("aabc", k=rng.randint(1, 5)))
        for _ in range(150)
    }
    pieces = [
        encode_piece("<unk>", kind=2),
        *(encode_piece(f"<0x{byte:02X}>", kind=6) for byte in range(256)),
    ]
    pieces += [
        encode_piece(word, -rng.randint(2, 4)) for word in sorted({*words, *"abc▁"})
    ]
    unigram_byte_fallback_spec = b"\x18\x01\x98\x02\x01"
    preserve_whitespace_spec = encode_field(1, b"identity") + b"\x20\x00"
    return (
        b"".join(pieces)
        + encode_field(2, unigram_byte_fallback_spec)
        + encode_field(3, preserve_whitespace_spec)
    )


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def model(request):
    return (
        read_tokenizer(DEFAULT_MODEL)
        if request.param == "bpe"
        else make_unigram_model()
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    alphabets = ["aabc", "aaabbc  ", "the quick brown.\n", "ab é"]
    return (
        EDGE_CASE_TEXTS
        + [generate_text(80)]
        + [
            "".join(rng.choices(chars, k=rng.randint(1, 400)))
            for chars in alphabets * 12
        ]
    )


@pytest.mark.parametrize("chunk_chars", [1, 23, 90])
def test_chunked_encoding_matches_full_text_encoding(model, texts, chunk_chars):
    codec = PieceCodec(model)
    for text in texts:
        chunks = [
            Chunk(codec, *chunk) for chunk in codec.chunks(text.encode(), chunk_chars)
        ]
        states = boundary_states(
            [dict(zip(("scores", "ranks"), chunk.transfer())) for chunk in chunks]
        )
        middle_ids = codec.encode((chunk.middle for chunk in chunks), len(chunks))
        ids_per_chunk = [
            chunk.backtrace(*state, middle.values)
            for chunk, state, middle in zip(chunks, states, middle_ids)
        ]
        assert np.concatenate(ids_per_chunk).tolist() == codec.processor.encode(text)


@pytest.mark.parametrize("chars_per_trie", [500, 10**6])
def test_trie_encoding_matches_per_text_encoding(
    model, texts, monkeypatch, chars_per_trie
):
    monkeypatch.setattr(prefix_trie, "CHARS_PER_TRIE", chars_per_trie)
    codec = PieceCodec(model)
    ids = codec.encode((codec.normalize(text.encode()) for text in texts), len(texts))
    assert ids.to_pylist() == codec.processor.encode(texts)


def test_trie_has_one_node_per_prefix(model):
    words = ["abca", "abcb", "ab", "b", "acc"]
    trie = prefix_trie.PrefixTrie(PieceCodec(model), pa.array(words))
    assert trie.n_nodes == len(
        {word[:n] for word in words for n in range(len(word) + 1)}
    )


def test_edge_case_and_large_documents_round_trip(spark, model, tmp_path):
    (path := tmp_path / "pieces.model").write_bytes(model)
    long_text = generate_text(60_000)
    processor = SentencePieceProcessor(model_proto=model)
    rows = [(1, text) for text in EDGE_CASE_TEXTS] + [
        (None, None),
        (None, "abca" * 5000),
        (2, long_text),
        (2, long_text),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "IDS", "chunk", "n_tokens"
    )
    encoded = token_counts.count_tokens(
        piece_coding.encode(docs, str(path), chunk_chars=2000), str(path)
    )
    decoded = collect_rows(
        piece_coding.decode(encoded.withColumnRenamed("text", "original"), str(path))
    )
    assert Counter((row["doc_id"], row["original"]) for row in decoded) == Counter(
        rows
    ) and preserves_clashing_columns(decoded)
    for row in decoded:
        assert row["ids"] == processor.encode(row["original"] or "") and row[
            "n_tokens"
        ] == len(row["ids"])
        assert row["text"] == (row["original"] or "") and row["lossless"]


def test_text_with_whitespace_marker_is_flagged_as_lossy(spark):
    assert not piece_coding.encode(make_documents_df(spark, ["a▁b"])).first().lossless


def test_decodes_edge_case_token_ids(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([-1, None, 10**6],), ([3 + 0xC3],)],
        "ids array<int>",
    )
    texts = [row.text for row in piece_coding.decode(df).collect()]
    assert texts == [None, "", "", "⁇  ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_matches_sentencepiece_on_sample_data(spark, sample_dir):
    processor = PieceCodec(read_tokenizer(DEFAULT_MODEL)).processor
    docs = read_table(spark, sample_dir, "documents")
    encoded = index_by_key(queries.piece_encoding(spark, sample_dir), "doc_id")
    counts_by_id = index_by_key(queries.token_counts(spark, sample_dir), "doc_id")
    tokens_by_lang = Counter()
    for doc in collect_rows(docs):
        ids = processor.encode(doc["text"])
        assert encoded[doc["doc_id"]]["ids"] == ids and counts_by_id[doc["doc_id"]][
            "n_tokens"
        ] == len(ids)
        tokens_by_lang[doc["lang"]] += len(ids)
    assert (
        dict(
            token_counts.aggregate_token_counts(docs, "lang")
            .select("lang", "n_tokens")
            .collect()
        )
        == tokens_by_lang
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            token_counts.count_tokens(piece_coding.encode(make_documents_df(spark, [])))
        )
        == []
    )
