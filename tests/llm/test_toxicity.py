"""Tests for the toxicity label model, mined lexicons and held-out accuracy. The insults are synthetic test data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriescast.llm import queries
from seriescast.llm.corpus import assign_fold, read_table
from seriescast.llm.label_model import fit_label_model
from seriescast.llm.toxic_cues import TermCounter
from seriescast.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.7, 0.6, 0.5, 0.6, 0.5, 0.4],
        [0.01, 0.02, 0.01, 0.02, 0.01, 0.05],
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)
    votes = np.column_stack([votes, votes[:, -1]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [true_labels[column == 1].mean() for column in votes.T], abs=0.05
    )
    assert model.correlations[5, 6] > 0.95 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.3 and independent_posterior > 0.8


def test_term_counter_matches_whole_words_and_stem_prefixes():
    counter = TermCounter(["scum", "grü*", "grü*+", "grüx+"])
    assert counter(f"grüx grüy {generate_text(700)}".encode()) == (702, {1: 2})
    assert counter("SCUM, scum scums. Grü grüx\nGRÜLL angrüx".encode()) == (
        7,
        {0: 2, 1: 2, 2: 2},
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = queries.toxicity_scores(spark, sample_dir)
    labels = read_table(spark, sample_dir, "labels")
    held_out = collect_rows(scores.where("held_out").join(labels, "doc_id"))
    assert np.mean([row["predicted"] == row["toxic"] for row in held_out]) > 0.93
    assert np.mean([row["predicted"] for row in held_out if row["toxic"]]) > 0.6

    read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(assign_fold(4) == 2, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)


def test_learns_unknown_stem_despite_many_toxic_near_duplicates(spark):
    rng = random.Random(0)

    def make_text(i):
        insults = (
            f" grux{generate_text(1, rng.random())} grux{generate_text(1, rng.random())}"
            if i % 8 == 0
            else ""
        )
        return generate_text(rng.randint(10, 120), i) + insults

    duplicated_text = f"{generate_text(150, 9, 'zi fo wa')} idiot moron"
    texts = [make_text(i) for i in range(800)] + [
        f"{duplicated_text} {i}" for i in range(400)
    ]
    labels = [(i, int(i % 8 == 0 or i >= 800)) for i in range(400, 1200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (400, 0),
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, texts),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    assert [
        terms
        for name, terms in model.voters.lexicons.items()
        if name.startswith("mined")
    ] == [["gru*"]]
    unlabelled_docs = make_documents_df(
        spark, [*texts[:399], generate_text(80, 1, "zi fo wa")]
    )
    flagged_ids = {
        row["doc_id"]
        for row in collect_rows(score_toxicity(unlabelled_docs, model))
        if row["toxicity"] >= 0.3
    }
    assert flagged_ids == set(range(0, 399, 8))


def test_scores_edge_case_rows_without_labels(spark):
    toxic_texts = [
        "Shut up, you stupid CLOWN!",
        "I will hurt you, f*ck",
        f"{generate_text(100_000)} idiot moron loser scum",
    ]
    clean_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "classic scumble"),
        *((i, generate_text(30, i)) for i in range(3, 60)),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, clean_rows + [(None, text) for text in toxic_texts]),
        "toxicity",
        "toxic",
    )
    model = fit_toxicity_model(docs)
    rows = collect_rows(score_toxicity(docs, model))
    assert_same_rows(
        model.corpus_scores,
        [{"doc_id": row["doc_id"], "toxicity": row["toxicity"]} for row in rows],
    )
    assert len(rows) == len(clean_rows) + len(
        toxic_texts
    ) and preserves_clashing_columns(rows)
    assert all(
        0 <= row["toxicity"] <= 1
        and (row["toxicity"] >= 0.3) == (row["text"] in toxic_texts)
        for row in rows
    )


def test_empty_input(spark):
    model = fit_toxicity_model(make_documents_df(spark, []))
    assert collect_rows(score_toxicity(make_documents_df(spark, []), model)) == []
    assert [
        row.toxicity > 0.5
        for row in score_toxicity(
            make_documents_df(spark, ["hi", "moron"]), model
        ).collect()
    ] == [0, 1]
