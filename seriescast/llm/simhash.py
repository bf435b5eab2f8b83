"""Near-duplicate text detection with SimHash and deletion-variant signatures (HmSearch; Zhang et al., 2013).

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Segment values are therefore indexed by their variants with one wildcard bit and matched with an
equi-join. Only distinct values are indexed, so at most two share a variant, however many duplicates the corpus holds.

Both sides of every join here grow with the corpus, so all are sort-merge joins. Without the hints, Spark estimates
exploded rows at the size of their compressed source column and would collect millions of variants for a broadcast join.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize, get_max_partitions
from seriescast.llm.components import connected_components
from seriescast.llm.corpus import DOC_KEY_COLUMNS, nest_rows, build_doc_key, unnest_rows
from seriescast.llm.groups import compute_salt, with_group_aggregates
from seriescast.llm.tasks import apply_text_udf, split_text_chunks

HASH_SEED = 42
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Only A to Z are lowercased,
    and words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words is hashed as one shingle.
    """
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in split_text_chunks(text, _WHITE_SPACE):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows are linked when their fingerprints differ in at most ``max_distance`` bits. Null texts and texts without words
    have fingerprint zero and are linked like any other. Duplicate rows are preserved. Rows with a null id are linked
    too, but ``component_id`` is null only if every id in the component is null.
    """
    return _assign_groups(docs, shingle_words, max_distance).selectExpr(
        "doc_id", "fingerprint", "head.doc_id component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each group found by ``find_near_duplicate_groups``.

    Ties are broken by a hash of the text and then by the other columns, so the choice never depends on row order.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    representative_keys = (
        grouped.where("doc = head.doc AND digest = head.digest")
        .select(DOC_KEY_COLUMNS)
        .distinct()
    )
    dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    unique_docs = (
        nest_rows(docs)
        .withColumn("repeat", F.row_number().over(dedup_window))
        .where("repeat = 1")
    )
    return unnest_rows(
        unique_docs.join(
            representative_keys.hint("merge"), DOC_KEY_COLUMNS, "left_semi"
        )
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, cell_size: int = 256
) -> DataFrame:
    """Return the pairs ``a``, ``b`` of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    The input must be deduplicated. A pair appears once per matching segment. Fingerprints that share a segment value
    are bucketed into cells of about ``cell_size``, and cell pairs are distributed across all tasks for verification.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be 0 to 63 bits.")
    n_segments = max_distance // 2 + 1
    # Segments are interleaved: bit i belongs to segment i mod n_segments.
    masks = [
        np.uint64(sum(1 << bit for bit in range(i, 64, n_segments))).view(np.int64)
        for i in range(n_segments)
    ]
    segment_values = F.array(
        *(F.col("fingerprint").bitwiseAND(int(mask)) for mask in masks)
    )
    segments = fingerprints.select(
        "fingerprint", F.posexplode(segment_values).alias("segment", "value")
    )
    segments_with_counts = with_group_aggregates(
        segments, ["segment", "value"], ["fingerprint"], F.count("*").alias("n")
    )
    cell = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / cell_size)).alias(
        "cell"
    )
    cells = materialize(
        segments_with_counts.groupBy("segment", "value", cell).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    other_cells = cells.toDF("segment", "other_value", "other_cell", "others")
    cell_pairs = (
        _close_segment_values(cells.select("segment", "value"), n_segments)
        .join(cells.hint("merge"), ["segment", "value"])
        .join(other_cells.hint("merge"), ["segment", "other_value"])
        .where("value != other_value OR cell <= other_cell")
        .repartition(
            get_max_partitions(cells.sparkSession),
            "value",
            "cell",
            "other_value",
            "other_cell",
        )
    )

    def is_close(b: Column) -> Column:
        return (F.bit_count(b.bitwiseXOR(F.col("a"))) <= max_distance) & (
            ~F.col("same_cell") | (F.col("a") < b)
        )

    candidates = cell_pairs.selectExpr(
        "explode(members) AS a",
        "others",
        "value = other_value AND cell = other_cell same_cell",
    )
    return candidates.select("a", F.explode(F.filter("others", is_close)).alias("b"))


def _close_segment_values(values: DataFrame, n_segments: int) -> DataFrame:
    """Pair each segment ``value`` with itself and with every ``other_value`` that differs only by one extra set bit."""
    values = values.repartition(
        get_max_partitions(values.sparkSession), "value"
    ).distinct()
    variants = values.withColumn(
        "wildcard", F.explode(F.sequence("segment", F.lit(63), F.lit(n_segments)))
    ).selectExpr(
        "wildcard",
        "value & ~shiftleft(1L, wildcard) AS variant",
        "getbit(value, wildcard) = 1 AS is_set",
    )
    unset_variants, set_variants = (
        variants.where(F.col("is_set") == is_set).drop("is_set")
        for is_set in (False, True)
    )
    neighbours = unset_variants.join(
        set_variants.hint("merge"), ["variant", "wildcard"]
    ).selectExpr(
        f"wildcard % {n_segments} AS segment",
        "variant AS value",
        "variant | shiftleft(1L, wildcard) AS other_value",
    )
    return neighbours.unionByName(values.withColumn("other_value", F.col("value")))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's document key and fingerprint, with its group's representative as ``head``."""
    fingerprint_col = apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "long"
    )
    doc_fingerprints = materialize(
        docs.select(*build_doc_key(), "doc_id", fingerprint_col.alias("fingerprint"))
    )
    doc_fingerprints = doc_fingerprints.withColumn(
        "salt", compute_salt(*DOC_KEY_COLUMNS)
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.collect_set("salt").alias("salts"),
        )
    )
    components = (
        connected_components(find_close_pairs(distinct_fingerprints, max_distance))
        .toDF("fingerprint", "root")
        .hint("merge")
    )
    with_roots = distinct_fingerprints.join(
        components, "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    with_representatives = with_group_aggregates(
        with_roots, ["root"], ["fingerprint"], F.min("first").alias("head")
    )
    salted_representatives = with_representatives.select(
        "fingerprint", "head", F.explode("salts").alias("salt")
    )
    return doc_fingerprints.join(
        salted_representatives.hint("merge"), ["fingerprint", "salt"]
    )
