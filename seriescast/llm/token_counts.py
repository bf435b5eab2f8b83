"""Count SentencePiece tokens without materializing their ids.

Each task builds a trie of the distinct pre-tokens in its texts, computes forward scores once per shared prefix and
stores the token count at each terminal node. A text's count is the sum over its pre-tokens, so no shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.llm.corpus import expand_struct
from seriescast.llm.lattice import DEFAULT_MODEL, Lattice
from seriescast.llm.prefix_trie import iter_trie_batches
from seriescast.llm.tasks import broadcast_factory, read_tokenizer, text_bytes


def count_tokens(docs: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Add ``n_pre_tokens`` and ``n_tokens``, the number of ids that ``piece_coding.encode`` produces for the text.

    Both are zero for a null or empty text. Each row is counted independently, regardless of its id.
    """
    get_lattice = broadcast_factory(docs.sparkSession, Lattice, read_tokenizer(model))

    @F.arrow_udf("n_pre_tokens long, n_tokens long")
    def count_batch(texts: pa.Array) -> pa.Array:
        n_pre_tokens, n_tokens = np.zeros((2, len(texts)), np.int64)
        for batch in iter_trie_batches(
            get_lattice(), (get_lattice().normalize(text.as_py()) for text in texts)
        ):
            np.add.at(n_pre_tokens, batch.rows, np.diff(batch.offsets))
            np.add.at(n_tokens, batch.rows, batch.n_tokens())
        return pa.StructArray.from_arrays(
            [n_pre_tokens, n_tokens], ["n_pre_tokens", "n_tokens"]
        )

    return expand_struct(docs, count_batch(text_bytes()))


def aggregate_token_counts(
    docs: DataFrame, *group_cols: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Aggregate ``n_documents``, ``n_bytes`` and ``n_tokens`` per group, including null keys, for data mix planning."""
    return (
        count_tokens(docs, model)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_documents"),
            F.sum(F.length(text_bytes())).alias("n_bytes"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
