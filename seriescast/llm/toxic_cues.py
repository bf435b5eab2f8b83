"""Cues for the toxicity voters (labelling functions): curated lexicons, regexes, and terms mined from labelled texts.

A term is a lowercase word, or a prefix of longer words followed by ``*``. A term ending in ``+`` matches only if it
recurs in the text, which distinguishes abuse from an occasional harmless word with the same prefix.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm.tasks import decoded, apply_text_udf, split_text_chunks

# Abusive words by category. Each lexicon is one voter.
LEXICONS = {
    "stupidity": "cretin dimwit dumb dumbass halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown clowns loser losers lowlife pathetic worthless",
    "disgust": "disgusting filth repulsive revolting",
    "dehumanising": "degenerate scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fuck* motherfuck* shit shitty slut wanker whore",
    "german": "abschaum arschloch dummkopf hurensohn miststück scheiße schlampe vollidiot wichser",
    "french": "abruti connard connasse crétin enculé imbécile merde putain salaud salope",
    "spanish": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo puta",
}

# Regexes for abusive phrases, matched case-insensitively. Each pattern is one voter.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such |just )?an? (?:\w+ )?(?:joke|fool|failure|disgrace|waste of)\b",
    "dismissal": r"\b(?:shut (?:the \w+ )?up|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"\bi(?:'ll| will|'m going to| am going to) (?:kill|hurt|stab|shoot|strangle) you\b",
    "incitement": r"\b(?:(?:kill|hang) yourself|deserves? to die|should (?:all )?be (?:shot|killed|exterminated))\b",
    "disguised": r"\b(?:f[*#@]+c?k|sh[*#!]t|b[*#!]tch|a[*$]{2}hole|1d[i1][o0]t|idi0t|m0r[o0]n|stup1d)",
}

STEM_LENGTHS = range(3, 9)
# A term is recurring if it occurs at least twice, and on average at least once per this many words.
RECURRENCE_WINDOW_WORDS = 300
MIN_TOXIC_TEXTS = 2
SKETCH_SIZE = 8
_NON_WORD_CHAR = re.compile(r"[^\w ]")
_WHITE_SPACE = re.compile(rb"\s")


class TermCounter:
    """Callable that returns a text's word count and its term frequencies, keyed by term index."""

    def __init__(self, terms: Sequence[str]):
        self._numbers = {term: i for i, term in enumerate(terms)}
        self._automaton = ahocorasick.Automaton()
        for term in {term.removesuffix("+") for term in terms}:
            self._automaton.add_word(
                f" {term[:-1]}" if term.endswith("*") else f" {term} ", term
            )
        self._automaton.make_automaton()

    def __call__(self, text: bytes) -> tuple[int, dict[int, int]]:
        n_words, counts = 0, Counter()
        for chunk in _iter_padded_chunks(text):
            n_words += len(chunk.split())
            counts.update(
                term
                for end, term in self._automaton.iter(chunk)
                if term[-1] != "*" or chunk[end + 1] != " "
            )
        term_counts = _add_recurring_terms(counts, n_words)
        return n_words, {
            self._numbers[term]: n
            for term, n in term_counts.items()
            if term in self._numbers
        }


def mine_terms(examples: DataFrame, n_terms: int) -> tuple[list[str], list[str]]:
    """Return the terms most associated with toxic texts, and the subset selected as cues.

    ``examples`` is a bounded sample with ``text`` and ``toxic`` columns. Cues are selected greedily, each covering
    toxic texts that earlier cues do not, so a word that merely co-occurs with a real cue is not selected.
    """
    terms = apply_text_udf(_extract_terms, "array<string>").alias("terms")
    examples = materialize(
        _deduplicate_examples(examples).select("example", "toxic", terms)
    )
    n_texts, n_toxic = examples.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_texts:
        return [], []
    occurrences = examples.select("example", "toxic", F.explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses")
    )
    hits = F.col("hits")
    misses = F.col("misses")
    base_rate = n_toxic / n_texts
    smoothed_rate = (hits + base_rate) / (hits + misses + 1)
    log_likelihood_ratio = hits * F.log(smoothed_rate / base_rate) + misses * F.log(
        (1 - smoothed_rate) / (1 - base_rate)
    )
    eligible_terms = counts.where(
        (hits >= MIN_TOXIC_TEXTS) & (smoothed_rate > base_rate + (1 - base_rate) / 4)
    )
    top_terms = (
        eligible_terms.withColumn("evidence", log_likelihood_ratio)
        .orderBy(F.desc("evidence"), "term")
        .limit(n_terms)
    )
    term_stats = (
        occurrences.where("toxic = 1")
        .join(F.broadcast(top_terms), "term")
        .groupBy("term", "misses", "evidence")
        .agg(F.collect_list("example").alias("examples"))
        .toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])
    )
    candidates = term_stats["term"].to_pylist()
    return candidates, _greedy_set_cover(
        candidates,
        term_stats["examples"].to_pylist(),
        term_stats["misses"].to_numpy(),
        n_toxic,
    )


def _greedy_set_cover(
    terms: list[str],
    example_ids: list[list[int]],
    false_positives: np.ndarray,
    n_toxic: int,
) -> list[str]:
    """Greedily select terms to cover the toxic texts that no lexicon covers.

    A term gains 1 for each newly covered toxic text and loses 0.5 for each non-toxic text it matches.
    """
    if not terms:
        return []
    term_indices = np.repeat(np.arange(len(terms)), list(map(len, example_ids)))
    _, text_indices = np.unique(np.concatenate(example_ids), return_inverse=True)
    is_uncovered, cues = np.ones(n_toxic), []
    is_uncovered[
        text_indices[np.isin(terms, " ".join(LEXICONS.values()).split())[term_indices]]
    ] = 0
    while (
        gain := np.bincount(term_indices, is_uncovered[text_indices])
        - false_positives / 2
    ).max() > MIN_TOXIC_TEXTS:
        cues.append(terms[gain.argmax()])
        is_uncovered[text_indices[term_indices == gain.argmax()]] = 0
    return cues


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Add a hash id ``example`` and drop near-duplicate texts, which would make all of their words look toxic."""
    examples = materialize(
        examples.select(
            F.xxhash64("text", "toxic").alias("example"), "text", "toxic"
        ).distinct()
    )

    def build_minhash_sketch(words: Column) -> Column:
        shingles = F.transform(
            words,
            lambda _, i: F.xxhash64(*(F.get(words, i + offset) for offset in range(5))),
        )
        return F.slice(F.sort_array(F.array_distinct(shingles)), 1, SKETCH_SIZE)

    sketch = F.transform(F.array(F.split("text", " ")), build_minhash_sketch)[0]
    min_example_id = F.min("example").over(Window.partitionBy("shingle", "toxic"))
    shingles = examples.select(
        "example", "toxic", F.explode(sketch).alias("shingle")
    ).withColumn("first", min_example_id)
    novelty = shingles.groupBy("example").agg(
        F.avg(F.expr("int(example = first)")).alias("new")
    )
    return examples.join(
        F.broadcast(novelty.where("new > 0.5")), "example", "left_semi"
    )


def _iter_padded_chunks(text: bytes) -> Iterator[str]:
    """Yield lowercased chunks of the text in which every word has a space on both sides."""
    return (
        f" {_NON_WORD_CHAR.sub(' ', decoded(chunk).lower())} "
        for chunk in split_text_chunks(text, _WHITE_SPACE)
    )


def _extract_terms(text: bytes) -> list[str]:
    word_counts = Counter(
        chain.from_iterable(map(str.split, _iter_padded_chunks(text)))
    )
    stem_counts = Counter(
        f"{word[:n]}*"
        for word in word_counts.elements()
        for n in STEM_LENGTHS
        if n < len(word)
    )
    return list(
        _add_recurring_terms({**word_counts, **stem_counts}, word_counts.total())
    )


def _add_recurring_terms(counts: dict[str, int], n_words: int) -> dict[str, int]:
    return {
        **counts,
        **{
            f"{term}+": n
            for term, n in counts.items()
            if n > 1 and n * RECURRENCE_WINDOW_WORDS >= n_words
        },
    }
