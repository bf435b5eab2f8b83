"""Tests for SimHash fingerprints and near-duplicate groups, checked against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from seriescast.llm import queries, simhash, tasks
from seriescast.llm.corpus import read_table
from tests.llm.support import (
    make_documents_df,
    preserves_clashing_columns,
    capture_query_plans,
    generate_text,
    reference_connected_components,
    with_clashing_columns,
)
from tests.support.compare import index_by_key, collect_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


@pytest.mark.parametrize("stretch", [3, 2**18])
def test_fingerprints_match_reference(monkeypatch, stretch):
    monkeypatch.setattr(tasks, "STRETCH", stretch)
    for text in [
        "",
        " \t\n",
        "One",
        "one     TWO ",
        "É é\xa0x\x0bY\x1cz",
        "a b c d",
        "a a a a a b",
        generate_text(3000),
    ]:
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [1, 2, 5])
def test_finds_exactly_the_pairs_within_hamming_distance(spark, max_distance):
    rng = random.Random(max_distance)
    flippable_bits = [0, 1, 2, 31, 32, 33, 40, 41, 50, 62, 63]
    bases = [rng.getrandbits(64), 0, 2**64 - 1]
    unsigned = {
        base ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
        for base in bases * 90
    }
    df = spark.createDataFrame(
        [(x - 2**64 * (x >= 2**63),) for x in unsigned], "fingerprint long"
    )
    actual = {
        frozenset(x % 2**64 for x in pair)
        for pair in simhash.find_close_pairs(df, max_distance, 3).collect()
    }
    assert actual == {
        frozenset((a, b))
        for a, b in combinations(unsigned, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_groups_match_reference_on_sample_data(spark, sample_dir):
    docs = collect_rows(read_table(spark, sample_dir, "documents"))
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    actual = index_by_key(queries.simhash_groups(spark, sample_dir), "doc_id")
    expected = {
        i: (i, f"{fingerprints[i]:016x}", root)
        for i, root in reference_connected_components(fingerprints, edges).items()
    }
    assert edges and {i: tuple(row.values()) for i, row in actual.items()} == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(150_000)
    rows = [
        (4, None),
        (3, ""),
        (None, " "),
        (5, "a b c"),
        (5, "a b c"),
        (5, "A b  c"),
        (5, "x"),
        (None, "nameless"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, [*rows, (9, long_text), (8, long_text + " end")]),
        "head",
        "repeat",
    )
    groups = Counter(
        (row["doc_id"], row["component_id"])
        for row in collect_rows(simhash.find_near_duplicate_groups(docs))
    )
    assert groups == {
        (4, 3): 1,
        (3, 3): 1,
        (None, 3): 1,
        (5, 5): 4,
        (None, None): 1,
        (9, 8): 1,
        (8, 8): 1,
    }
    deduplicated = collect_rows(simhash.drop_near_duplicates(docs))
    assert Counter(row["doc_id"] for row in deduplicated) == {
        3: 1,
        5: 2,
        None: 1,
        8: 1,
    } and preserves_clashing_columns(deduplicated)


def test_grouping_does_not_broadcast_corpus_sized_data(spark, monkeypatch, capsys):
    docs = make_documents_df(
        spark, [generate_text(30, seed % 20) for seed in range(30)]
    )
    plans = capture_query_plans(
        lambda: simhash.find_near_duplicate_groups(docs), monkeypatch, capsys
    )
    assert "SortMergeJoin [variant" in plans and "Broadcast" not in plans


def test_empty_input(spark):
    assert (
        collect_rows(simhash.find_near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )
