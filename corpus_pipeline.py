"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last return the ``documents`` columns and pass any extra
columns through unchanged, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.llm import language, packing, simhash, toxicity
from seriescast.llm.corpus import assign_fold, read_table, unnest_rows
from seriescast.llm.queries import TOXICITY_THRESHOLD, read_training_labels
from seriescast.llm.repeated_lines import remove_repeated_runs

MIN_LANGUAGE_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Scoring uses only the text, and null text is treated as empty."""
    model = toxicity.fit_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return unnest_rows(
        toxicity.score_toxicity(_nest_source_row(docs), model).where(
            F.col("toxicity") < TOXICITY_THRESHOLD
        )
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents not confidently identified as a corpus language, including those with null text or no letters.

    If there are no language labels to train on, only documents with null text or no letters are dropped.
    """
    model = language.fit_language_model(docs.where(assign_fold(5) != 0))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = language.identify_languages(_nest_source_row(docs), model)
    return unnest_rows(scored_df.where(F.col("lang_score") >= MIN_LANGUAGE_SCORE))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and update ``n_chars``. Rows are kept even if their text becomes empty."""
    return unnest_rows(
        remove_repeated_runs(_nest_source_row(docs)),
        text=F.col("text"),
        n_chars=F.length("text").cast("long"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, returning one row per piece with its token ids, sequence id and offset.

    Use ``packing.assemble_sequences`` to concatenate the pieces into sequences.
    """
    packed_df = packing.pack_pieces(packing.split_into_pieces(docs))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest the source row in a struct so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
