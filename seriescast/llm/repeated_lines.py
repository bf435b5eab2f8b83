"""Corpus-wide deduplication of runs of lines, using winnowing (Schleimer et al., 2003).

A run qualifies if it has at least ``min_lines`` lines or ``min_chars`` characters, so a repeated paragraph is removed
while a repeated heading is kept. The minimum line hash of every shortest qualifying run is selected as a fingerprint,
which guarantees that two occurrences of a run share one. Positions with the same fingerprint are joined and extended in
both directions.

Extending every position against every other would be quadratic, and extending only against the first occurrence would
miss runs around a common line. Instead, all positions are extended at once and matched on a hash of the lines they
cover. Extension can stop at ``min_lines``: a longer run is covered by overlapping matches, which are then merged.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm.corpus import DOC_KEY_COLUMNS, nest_rows, build_doc_key, unnest_rows
from seriescast.llm.groups import with_group_aggregates


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove repeated runs from each row's ``text`` and list their zero-based first and last lines in ``removed_runs``.

    A run is removed if it also starts in a document with a smaller id or earlier in the same document. Lines are
    trimmed before comparison; blank lines are ignored when comparing and removed along with the enclosing run. A null
    text stays null, and a fully duplicated text becomes empty. Documents with a null id sort last, and those that share
    an id are ordered by a hash of their text. Duplicate rows count as one document and get the same result.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("A run must have at least one line and one character.")
    if min_lines == 1:
        # The same runs qualify, and extending to a second line also covers any blank lines in between.
        min_lines, min_chars = 2, 1
    line_hashes = materialize(
        docs.select(*build_doc_key(), _hash_lines().alias("lines"))
    )
    fingerprints = line_hashes.select(
        *DOC_KEY_COLUMNS,
        F.inline(_winnow_fingerprints(F.col("lines"), min_lines, min_chars)),
    )
    n_occurrences = F.count("*").alias("n")
    is_repeated = F.col("n") > 1
    repeated_fingerprints = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        DOC_KEY_COLUMNS,
        n_occurrences,
        having=is_repeated,
    )
    candidates = materialize(
        repeated_fingerprints.select(
            *DOC_KEY_COLUMNS, F.inline(_candidate_runs(min_lines, min_chars))
        )
    )
    position = F.struct(*DOC_KEY_COLUMNS, "first_line")
    matches = with_group_aggregates(
        candidates,
        ["run"],
        DOC_KEY_COLUMNS,
        n_occurrences,
        F.min(position).alias("earliest"),
        having=is_repeated,
    )
    runs = _merge_overlapping_runs(matches.where(position > F.col("earliest")))

    # Each partition has few runs, so use a shuffle hash join to avoid sorting the document texts.
    docs_with_runs = nest_rows(docs).join(
        runs.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    deduplicated_text = F.when(F.isnull("runs"), F.col("row.text")).otherwise(
        _strip_runs(F.col("row.text"), F.col("runs"))
    )
    return unnest_rows(
        docs_with_runs,
        text=deduplicated_text,
        removed_runs=F.coalesce("runs", F.array()),
    )


def _hash_lines() -> Column:
    """Return the ``number``, ``hash`` and length (``chars``) of each non-blank line."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    lines = F.transform(
        trimmed,
        lambda line, i: F.struct(
            i.alias("number"),
            F.xxhash64(line).alias("hash"),
            F.length(line).alias("chars"),
        ),
    )
    return F.filter(lines, lambda line: line.chars > 0)


def _winnow_fingerprints(lines: Column, min_lines: int, min_chars: int) -> Column:
    """Select each window's minimum hash as a ``fingerprint``, with its ``context`` lines and its index ``at`` in them."""

    def find_min_hash_index(window: Column, start: Column) -> Column:
        cumulative_chars = accumulate(F.get(window, i).chars for i in range(min_lines))
        qualifying_lengths = (
            F.when(total >= (min_chars if n < min_lines else 0), n)
            for n, total in enumerate(cumulative_chars, 1)
        )
        sort_keys = F.transform(
            F.slice(window, 1, F.coalesce(*qualifying_lengths)),
            lambda line, i: F.struct(line.hash, (-i).alias("back")),
        )
        return start - F.array_min(sort_keys).back

    def attach_context(index: Column) -> Column:
        offset = F.least(index, F.lit(min_lines - 1))
        context = F.slice(lines, index - offset + 1, offset + min_lines)
        return F.struct(
            F.get(lines, index).hash.alias("fingerprint"),
            offset.alias("at"),
            context.alias("context"),
        )

    windows = F.transform(lines, lambda _, start: F.slice(lines, start + 1, min_lines))
    return F.transform(
        F.array_distinct(F.array_compact(F.transform(windows, find_min_hash_index))),
        attach_context,
    )


def _candidate_runs(min_lines: int, min_chars: int) -> Column:
    """Return the qualifying runs of up to ``min_lines`` lines around a fingerprint, each with a content hash."""

    def build_candidate(lookback: int, n_lines: int) -> Column:
        start = F.col("at") - lookback
        lines = [F.get("context", start + i) for i in range(n_lines)]
        run = F.struct(
            F.xxhash64(*(line.hash for line in lines)).alias("run"),
            lines[0].number.alias("first_line"),
            lines[-1].number.alias("last_line"),
        )
        return F.when(
            sum(line.chars for line in lines)
            >= (min_chars if n_lines < min_lines else 0),
            run,
        )

    return F.array_compact(
        F.array(
            *(
                build_candidate(lookback, n)
                for n in range(1, min_lines + 1)
                for lookback in range(n)
            )
        )
    )


def _merge_overlapping_runs(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches into a sorted array of ``runs`` per document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("first_line")
    prev_max_end = F.max("last_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.groupBy(*DOC_KEY_COLUMNS, "first_line")
        .agg(F.max("last_line").alias("last_line"))
        .withColumn(
            "opens",
            F.when(
                prev_max_end.isNull() | (F.col("first_line") > prev_max_end + 1),
                F.col("first_line"),
            ),
        )
        .withColumn("first_line", F.max("opens").over(doc_window))
        .groupBy(*DOC_KEY_COLUMNS, "first_line")
        .agg(F.max("last_line").alias("last_line"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            )
        )
    )


def _strip_runs(text: Column, runs: Column) -> Column:
    """Return the text without the lines covered by ``runs``."""

    def keep_lines_outside_runs(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run.last_line + 1), 0)
        ends = F.array_append(runs.first_line, F.size(lines))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return F.array_join(
        F.transform(F.array(F.split(text, "\n")), keep_lines_outside_runs)[0], "\n"
    )
