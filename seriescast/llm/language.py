"""Language identification with a string kernel and kernel ridge regression.

The kernel counts the character n-grams, of all lengths up to ``MAX_NGRAM_LENGTH``, that two texts share, normalised to
1 for identical texts. Training compares a sample against a small set of landmark texts (the Nystrom method) and fits a
one-vs-rest ridge regression per language. The scores for a text are ``presence @ landmarks.T @ coefficients``; the
product of the last two factors is precomputed, so inference takes one matrix multiplication per batch of texts.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm.corpus import uniform, expand_struct
from seriescast.llm.tasks import STRETCH, decoded, apply_text_udf, text_bytes
from seriescast.llm.vectors import as_matrix

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
SLOT_BITS = 16
TEXTS_PER_MATMUL = 32
_HASH_MULTIPLIER = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    """Fitted model: the languages, the weights per n-gram hash slot and language, and the landmarks' character set."""

    languages: list[str]
    weights: np.ndarray
    alphabet: str


def compute_ngram_spectrum(text: bytes) -> np.ndarray:
    """Return a boolean presence vector of the hashed character n-grams in the lower-cased, space-padded text."""
    presence = np.zeros(2**SLOT_BITS, bool)
    padded = f" {decoded(text).lower()} "
    for start in range(0, len(padded), STRETCH):
        code_points = np.frombuffer(
            padded[start : start + STRETCH + MAX_NGRAM_LENGTH].encode("utf-32-le"),
            "<u4",
        )
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for n in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ code_points[n:]) * _HASH_MULTIPLIER
            presence[(hashes >> (32 - SLOT_BITS)).astype(np.intp)] = True
    return presence


def presence_kernel(spectra: Iterable[np.ndarray], landmarks: np.ndarray) -> np.ndarray:
    """Compute the normalised count of shared hash slots between each bit-packed spectrum and each landmark."""

    def popcount(packed: np.ndarray) -> np.ndarray:
        return np.bitwise_count(packed.view(np.uint64)).sum(axis=-1, dtype=np.uint32)

    return np.array(
        [popcount(landmarks & bits) / np.sqrt(popcount(bits)) for bits in spectra]
    ) / np.sqrt(popcount(landmarks))


def fit_language_model(
    train_df: DataFrame,
    sample_size: int = 8_000,
    n_landmarks: int = 256,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Train on at most ``sample_size`` distinct (``text``, ``lang``) rows, stratified equally by language.

    Rows with a null language or no letters are ignored. Each language needs a landmark, so only the ``n_landmarks``
    most frequent languages are kept. Only the landmark bitsets and the sample's kernel rows are collected to the
    driver.
    """
    train_df = train_df.select("text", "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    lang_counts_df = (
        train_df.groupBy("lang")
        .agg(F.approx_count_distinct("text").alias("n"))
        .orderBy(F.desc("n"), "lang")
    )
    counts = dict(lang_counts_df.take(min(n_landmarks, sample_size)))
    if not counts:
        return LanguageModel([], np.zeros((2**SLOT_BITS, 0), np.float32), "")
    languages = sorted(counts)
    rows_per_language = sample_size // len(counts)
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, n in counts.items()
            for x in (lang, (1.5 * rows_per_language + 20) / n)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(uniform("text"), "text")
    )
    candidates_df = train_df.where(
        uniform("text") < fractions[F.col("lang")]
    ).distinct()
    sample_df = materialize(
        candidates_df.withColumn("rank", rank).where(F.col("rank") <= rows_per_language)
    )

    landmarks_df = sample_df.where(F.col("rank") <= n_landmarks // len(languages))
    landmarks = sorted(
        row[0]
        for row in landmarks_df.select(
            apply_text_udf(_encode_landmark, "bits binary, chars string")
        ).collect()
    )
    landmark_bits = np.array(
        [np.frombuffer(landmark.bits, np.uint8) for landmark in landmarks]
    )
    alphabet = "".join(
        sorted(
            {
                char
                for landmark in landmarks
                for char in landmark.chars + landmark.chars.swapcase()
            }
        )
    )

    @F.arrow_udf("array<float>")
    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        spectra = (np.packbits(compute_ngram_spectrum(text.as_py())) for text in texts)
        return pa.array(
            list(presence_kernel(spectra, landmark_bits).astype(np.float32))
        )

    kernel_table = sample_df.select(
        "lang", "rank", compute_kernel_rows(text_bytes()).alias("kernel")
    ).toArrow()
    kernel_table = kernel_table.sort_by([("lang", "ascending"), ("rank", "ascending")])
    targets = np.array(kernel_table["lang"].to_pylist())[:, None] == np.array(languages)
    coefficients = nystrom_ridge(
        as_matrix(kernel_table["kernel"]),
        presence_kernel(landmark_bits, landmark_bits),
        targets,
        reg_param,
    )

    weights = np.zeros((2**SLOT_BITS, len(languages)), np.float32)
    for landmark, coefficient in zip(landmark_bits, coefficients):
        slots = np.flatnonzero(np.unpackbits(landmark))
        weights[slots] += coefficient / np.sqrt(len(slots))
    # Centre the weights so that slots set only by hash collisions in long texts cancel out.
    return LanguageModel(languages, weights - weights.mean(axis=0), alphabet)


def _encode_landmark(text: bytes) -> tuple[bytes, str]:
    return np.packbits(compute_ngram_spectrum(text)).tobytes(), "".join(
        set(decoded(text))
    )


def nystrom_ridge(
    kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    reg_param: float,
) -> np.ndarray:
    """Solve for the landmark coefficients of each target column, dropping directions with near-zero eigenvalues."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = kernel @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + reg_param * np.eye(features.shape[1]),
        features.T @ targets,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a confidence ``lang_score`` between 0 and 1.

    The confidence is the predicted language's share of the positive regression outputs, multiplied by the fraction of
    the text's characters known to the model. It is low for mixed-language text and for scripts not seen in training.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties are
    broken alphabetically. Each prediction uses the row's full text and depends on no other column or row.
    """
    languages = model.languages
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    unknown_chars_re = re.compile(
        f"[^{re.escape(model.alphabet + string.digits + string.punctuation + string.whitespace)}]+"
    )

    def select_language(text: str, scores: np.ndarray) -> tuple[str, float]:
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        positive_scores = np.maximum(scores, 0)
        char_coverage = len(unknown_chars_re.sub("", text)) / len(text)
        return languages[scores.argmax()], char_coverage * float(
            positive_scores.max() / (positive_scores.sum() or 1)
        )

    def predict_batch(texts: list[bytes]) -> Iterable[tuple[str, float]]:
        scores = (
            np.array([compute_ngram_spectrum(text) for text in texts], np.float32)
            @ broadcast_weights.value
        )
        return map(select_language, map(decoded, texts), scores)

    @F.arrow_udf("lang_pred string, lang_score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(i, TEXTS_PER_MATMUL).to_pylist()
            for i in range(0, len(texts), TEXTS_PER_MATMUL)
        )
        results = [result for batch in batches for result in predict_batch(batch)]
        return pa.array(
            results, pa.struct({"lang_pred": pa.string(), "lang_score": pa.float64()})
        )

    return expand_struct(docs, predict_udf(text_bytes()))
