"""Jobs that run each operator with production settings on a directory's full ``documents`` or ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.llm import (
    language,
    neighbours,
    packing,
    piece_coding,
    simhash,
    toxicity,
)
from seriescast.llm.corpus import assign_fold, read_table
from seriescast.llm.embedding_dedup import find_near_duplicate_vectors
from seriescast.llm.license_templates import KEY_PHRASES
from seriescast.llm.licenses import scan_licenses
from seriescast.llm.repeated_lines import remove_repeated_runs
from seriescast.llm.token_counts import count_tokens

TOXICITY_THRESHOLD = 0.3


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours by Euclidean distance of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key phrase positions, detected license labels and fraction of words in license text."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    key_phrase_matches = F.filter(
        "licenses", lambda match: match.label.isin([label for label, _ in KEY_PHRASES])
    )
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(key_phrase_matches).cast("long").alias("n_base"),
        F.array_min(key_phrase_matches.first_word).alias("first_word"),
        F.array_max(key_phrase_matches.first_word).alias("last_word"),
        format_labels(key_phrase_matches).alias("base_labels"),
        format_labels(F.col("licenses")).alias("labels"),
        F.col("license_share").alias("score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which lines were removed."""
    n_removed = F.aggregate(
        "removed_runs",
        F.lit(0),
        lambda acc, run: acc + run.last_line - run.first_line + 1,
    )
    return remove_repeated_runs(_read_texts(spark, data_dir)).withColumn(
        "n_removed_lines", n_removed.cast("long")
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is held out of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.where(assign_fold(5) != 0))
    )
    held_out = assign_fold(5).eqNullSafe(0).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", F.col("lang_score").alias("score")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 4,096-token sequences, returning each piece's position and a checksum of its ids."""
    pieces = packing.split_into_pieces(_read_texts(spark, data_dir))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group, linking at Hamming distance <= 2."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of one of four folds are held out to measure accuracy."""
    model = toxicity.fit_toxicity_model(
        _read_texts(spark, data_dir), read_training_labels(spark, data_dir)
    )
    return model.corpus_scores.select(
        "doc_id",
        assign_fold(4).eqNullSafe(2).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = piece_coding.encode(_read_texts(spark, data_dir))
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and SentencePiece tokens, keeping language and source as grouping keys."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "lang", "source", "n_pre_tokens", "n_tokens")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group, matching within its label at cosine similarity >= 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


JOBS = [
    nearest_neighbours,
    license_scan,
    line_dedup,
    language_id,
    sequence_packing,
    simhash_groups,
    toxicity_scores,
    piece_encoding,
    token_counts,
    embedding_groups,
]


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the held-out fold."""
    return read_table(spark, data_dir, "labels").where(assign_fold(4) != 2)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
