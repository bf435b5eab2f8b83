"""Toxicity scoring with weak supervision (Ratner et al., 2016).

Noisy voters (labelling functions) are applied to every document. A generative label model estimates their accuracies
and correlations from the vote patterns of the whole corpus, and a logistic regression is trained on its posterior
labels. The regression uses more terms than the voters do, so it also learns words that co-occur with their cues.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize, create_empty_df
from seriescast.llm.corpus import (
    DOC_KEY_COLUMNS,
    bounded_sample,
    build_doc_key,
    unnest_rows,
)
from seriescast.llm.label_model import LabelModel, fit_label_model
from seriescast.llm.tasks import broadcast_factory, text_bytes
from seriescast.llm.toxic_cues import LEXICONS, PATTERNS, TermCounter, mine_terms

N_MINED_VOTERS = 6
# Voters based on a text's total cue count: more than one cue, or more than one per DENSITY_WINDOW_WORDS words.
POOLED_VOTERS = ["repeated", "dense"]
DENSITY_WINDOW_WORDS = 150
# Number of features before the pattern and term features: intercept, log length, and the cue count capped at 1 and 3.
N_GENERAL = 4


class Voters(NamedTuple):
    """The vocabulary of terms to count, and the lexicons that act as voters."""

    terms: list[str]
    lexicons: dict[str, list[str]]

    def names(self) -> list[str]:
        """Return the voter names in bit order."""
        return [*POOLED_VOTERS, *PATTERNS, *self.lexicons]

    def evidence(self, spark: SparkSession) -> Column:
        """Return a struct of each text's ``votes`` bitmask and sparse features (``slots`` indices and ``values``)."""
        get_counter = broadcast_factory(spark, TermCounter, self.terms)
        voter_bits = {name: i for i, name in enumerate(self.names())}
        voter_by_term = {
            term: name for name, terms in self.lexicons.items() for term in terms
        }
        # Signals are indexed with patterns first, then terms. A term outside every lexicon is a feature but not a cue.
        masks = [
            1 << voter_bits[name] if name else 0
            for name in [*PATTERNS, *map(voter_by_term.get, self.terms)]
        ]

        def featurize_text(
            text: bytes, matched: np.ndarray
        ) -> tuple[int, list[int], list[float]]:
            n_words, term_counts = get_counter()(text)
            signals = dict.fromkeys(matched.nonzero()[0].tolist(), 1) | {
                len(PATTERNS) + i: n for i, n in term_counts.items()
            }
            n_cues = sum(n for signal, n in signals.items() if masks[signal])
            votes = sum({masks[signal] for signal in signals})
            votes |= (n_cues > 1) << voter_bits["repeated"] | (
                n_cues * DENSITY_WINDOW_WORDS > n_words
            ) << voter_bits["dense"]
            general_features = [
                1.0,
                math.log1p(n_words) - math.log(DENSITY_WINDOW_WORDS),
                min(n_cues, 1),
                min(n_cues, 3),
            ]
            indices = [*range(N_GENERAL), *(N_GENERAL + signal for signal in signals)]
            return (
                votes,
                indices,
                [*general_features, *map(math.log1p, signals.values())],
            )

        @F.arrow_udf("votes long, slots array<int>, values array<double>")
        def featurize_batch(texts: pa.Array) -> pa.Array:
            pattern_matches = [
                np.asarray(pc.match_substring_regex(texts, p, ignore_case=True))
                for p in PATTERNS.values()
            ]
            rows = [
                featurize_text(text.as_py(), matched)
                for text, matched in zip(texts, np.transpose(pattern_matches))
            ]
            fields = {
                "votes": pa.int64(),
                "slots": pa.list_(pa.int32()),
                "values": pa.list_(pa.float64()),
            }
            return pa.array(rows, pa.struct(fields))

        return featurize_batch(text_bytes())


class ToxicityModel(NamedTuple):
    """The voters, the fitted label model, and the classifier's feature weights.

    ``corpus_scores`` has ``doc_id`` and ``toxicity`` for every row of the training corpus. The scores match those of
    ``score_toxicity``, but reuse the features materialized during fitting, so the text is not scanned again.
    """

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    corpus_scores: DataFrame


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_labelled: int = 20_000,
    sample_size: int = 50_000,
    n_mined_terms: int = 1024,
) -> ToxicityModel:
    """Train a toxicity classifier on a corpus and optional ``labels`` with ``doc_id`` and ``toxic`` columns.

    At most ``max_labelled`` labelled texts are used to mine additional lexicons in any language and to anchor the label
    model. Votes are counted over all documents. The classifier is fitted to the posterior labels of at most
    ``sample_size`` of them. Labels other than 0 and 1 are ignored, and an id with conflicting labels counts as toxic.
    """
    spark = docs.sparkSession
    labels = (
        create_empty_df(spark, "doc_id long, toxic int") if labels is None else labels
    )
    labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = materialize(bounded_sample(labels, max_labelled, "doc_id"))
    docs = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id", "left")

    labelled_docs = (
        docs.where(F.isnotnull("toxic"))
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    candidates, cues = mine_terms(labelled_docs, n_mined_terms)
    lexicons = {name: words.split() for name, words in LEXICONS.items()}
    lexicons |= {
        f"mined_{i}": cues[i::N_MINED_VOTERS]
        for i in range(min(N_MINED_VOTERS, len(cues)))
    }
    voters = Voters(sorted({*candidates}.union(*lexicons.values())), lexicons)

    features_df = docs.select(
        *build_doc_key(), "doc_id", "toxic", voters.evidence(spark).alias("evidence")
    )
    features_df = materialize(
        features_df.select(*DOC_KEY_COLUMNS, "doc_id", "toxic", "evidence.*")
    )
    # Safe to collect: the row count is bounded by the number of distinct vote patterns, regardless of corpus size.
    vote_patterns = (
        features_df.groupBy("votes", "toxic")
        .count()
        .orderBy("votes", "toxic")
        .toArrow()
    )
    label_model = fit_label_model(
        _unpack_votes(vote_patterns, voters),
        vote_patterns["count"].to_numpy(),
        _known_labels(vote_patterns),
    )

    sample = bounded_sample(features_df, sample_size, *DOC_KEY_COLUMNS).toArrow()
    targets = np.where(
        np.isnan(_known_labels(sample)),
        label_model.posterior(_unpack_votes(sample, voters)),
        _known_labels(sample),
    )
    weights = _fit_logistic(
        sample, targets, N_GENERAL + len(PATTERNS) + len(voters.terms)
    )
    scores = features_df.select(
        "doc_id", _logistic_score(weights, "slots", "values").alias("toxicity")
    )
    return ToxicityModel(voters, label_model, weights, scores)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on each row's full text. Null text is scored as empty text."""
    features_df = docs.select(
        F.struct("*").alias("row"),
        model.voters.evidence(docs.sparkSession).alias("evidence"),
    )
    return unnest_rows(
        features_df,
        toxicity=_logistic_score(model.weights, "evidence.slots", "evidence.values"),
    )


def _logistic_score(weights: np.ndarray, indices_col: str, values_col: str) -> Column:
    products = F.zip_with(
        indices_col,
        values_col,
        lambda index, value: F.get(F.lit(weights), index) * value,
    )
    margin = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    return 1 / (1 + F.exp(-margin))


def _unpack_votes(table: pa.Table, voters: Voters) -> np.ndarray:
    return table["votes"].to_numpy()[:, None] >> np.arange(len(voters.names())) & 1


def _known_labels(table: pa.Table) -> np.ndarray:
    return table["toxic"].cast(pa.float64()).to_numpy()


def _fit_logistic(
    sample: pa.Table, targets: np.ndarray, n_features: int, n_steps: int = 400
) -> np.ndarray:
    """Fit a logistic regression on soft labels using accelerated gradient descent with per-feature step sizes.

    Weights are regularized toward a prior that treats any cue as toxic, which applies where the sample has no evidence.
    """
    row_indices = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["slots"]).to_numpy()
    )
    feature_indices, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("slots", "values")
    )
    prior = np.zeros(n_features)
    penalty = np.ones(n_features)
    prior[:N_GENERAL], penalty[:N_GENERAL] = (-4, 0, 3, 2), 0.1
    curvature = (
        np.bincount(
            feature_indices,
            np.abs(values) * np.bincount(row_indices, np.abs(values))[row_indices],
            n_features,
        )
        / 4
        + penalty
    )
    weights = lookahead = prior
    for step in range(n_steps):
        errors = (
            1
            + np.tanh(np.bincount(row_indices, values * lookahead[feature_indices]) / 2)
        ) / 2 - targets
        gradient = np.bincount(
            feature_indices, values * errors[row_indices], n_features
        ) + penalty * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
