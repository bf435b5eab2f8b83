"""Tests for language identification: the string kernel, kernel ridge regression and held-out accuracy."""

import numpy as np
import pytest

from seriescast.llm import language, queries
from seriescast.llm.corpus import read_table
from tests.llm.support import (
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import collect_rows

SYLLABLES = {
    "aa": "ka ro mi ten sul ba ve",
    "bb": "ka ri mo sch ung be ver",
    "cc": "да ни ко ст ов ра",
}


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["Banana band", "bandana", generate_text(60), "ДА да"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    packed = np.array(
        [np.packbits(language.compute_ngram_spectrum(text.encode())) for text in texts]
    )
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for a in ngrams] for b in ngrams]
    np.testing.assert_allclose(
        language.presence_kernel(packed, packed), expected, atol=0.015
    )


def test_ngram_spectrum_is_independent_of_chunk_size(monkeypatch):
    text = f"{generate_text(200)} xyz".encode()
    expected = language.compute_ngram_spectrum(text)
    monkeypatch.setattr(language, "STRETCH", 7)
    assert (language.compute_ngram_spectrum(text) == expected).all()


def test_nystrom_ridge_is_exact_when_all_points_are_landmarks():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 8))
    targets = rng.normal(size=(12, 3))
    kernel = points @ points.T
    exact = np.linalg.solve(kernel + 0.5 * np.eye(12), targets)
    np.testing.assert_allclose(
        kernel @ language.nystrom_ridge(kernel, kernel, targets, 0.5), kernel @ exact
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    rows = collect_rows(
        queries.language_id(spark, sample_dir).join(
            read_table(spark, sample_dir, "documents"), "doc_id"
        )
    )
    assert np.mean([row["held_out"] for row in rows]) == pytest.approx(0.2, abs=0.05)
    assert (
        np.mean([row["lang_pred"] == row["lang"] for row in rows if row["held_out"]])
        > 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_handles_rare_language_and_edge_case_rows(spark):
    class_sizes = {"aa": 300, "bb": 40, "cc": 3}
    examples = [
        (i, generate_text(5 + i % 60, i, SYLLABLES[lang]), lang)
        for lang, n in class_sizes.items()
        for i in range(n)
    ]
    examples += [examples[0]] * 200 + [
        (None, None, "dd"),
        (1, "123", "ee"),
        (2, "text", None),
    ]
    model = language.fit_language_model(
        with_clashing_columns(make_documents_df(spark, examples)),
        sample_size=90,
        n_landmarks=30,
    )
    assert model.languages == ["aa", "bb", "cc"]

    rows = [
        (None, generate_text(n, 1000 + n, SYLLABLES[lang]), lang)
        for lang in class_sizes
        for n in (12, 12, 100_000)
    ]
    rows += [(1, text, "und") for text in (None, "", " 12 ½ _!? ")]
    predictions = collect_rows(
        language.identify_languages(
            with_clashing_columns(make_documents_df(spark, rows), "lang_pred"), model
        )
    )
    assert len(predictions) == len(rows) and preserves_clashing_columns(predictions)
    assert all(
        row["lang_pred"] == row["lang"]
        and (row["lang_score"] > 0.5) == (row["lang"] != "und")
        for row in predictions
    )


def test_score_stays_high_when_text_fills_most_hash_buckets(spark):
    examples = [
        (i, generate_text(40, i, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(30)
    ]
    noise = "".join(
        np.random.default_rng(0).choice(list("0123456789+-*/=()[]%#"), 120_000)
    )
    text = f"{generate_text(100_000, 0, SYLLABLES['aa'])} {noise}"
    predictions = language.identify_languages(
        make_documents_df(spark, [text]),
        language.fit_language_model(make_documents_df(spark, examples)),
    )
    assert language.compute_ngram_spectrum(text.encode()).mean() > 0.7
    assert predictions.where("lang_pred = 'aa' AND lang_score > 0.7").count() == 1


def test_predicts_undetermined_without_training_data(spark):
    model = language.fit_language_model(make_documents_df(spark, []))
    assert (
        language.identify_languages(make_documents_df(spark, ["text"]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        collect_rows(language.identify_languages(make_documents_df(spark, []), model))
        == []
    )
