"""Helpers for UDFs and other Python code that runs on executors."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Long texts are processed in chunks of about this length, so a task never holds all their words in memory.
STRETCH = 2**18
# Maximum number of per-word results that a Python worker caches, which takes about 30 MB.
MAX_CACHE_ENTRIES = 200_000

BYTES_PER_BATCH = 4_000_000
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with null as empty. Bytes reach Python even if they are invalid UTF-8.

    Spark's default Arrow batch size suits short rows and can only be changed for the whole session, so this also sets
    the session's batch byte limit unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, BYTES_PER_BATCH)
    return F.coalesce("text", F.lit("")).cast("binary")


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for invalid sequences."""
    return text.decode(errors="replace")


def apply_row_udf(func: Callable, return_type: str, column: Column) -> Column:
    """Apply ``func`` to each value of ``column`` through an Arrow UDF with the given DDL return type."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(values: pa.Array) -> pa.Array:
        # Python objects are several times the size of Arrow values, so convert only a few rows at a time.
        slices = (values.slice(start, 64) for start in range(0, len(values) + 1, 64))
        return pa.concat_arrays(
            [pa.array([func(x.as_py()) for x in rows], arrow_type) for rows in slices]
        )

    return F.arrow_udf(process_batch, return_type)(column)


def apply_text_udf(func: Callable[[bytes], object], return_type: str) -> Column:
    """Apply ``func`` to each row's ``text_bytes`` using ``apply_row_udf``."""
    return apply_row_udf(func, return_type, text_bytes())


def split_text_chunks(text: str | bytes, boundary: re.Pattern) -> Iterator[str | bytes]:
    """Yield consecutive chunks of a text, ending each at the first ``boundary`` match at least ``STRETCH`` into it."""
    start = 0
    while match := boundary.search(text, start + STRETCH):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def broadcast_factory(
    spark: SparkSession, build: Callable, *arguments: object
) -> Callable:
    """Broadcast plain arguments and return a getter that lazily calls ``build(*arguments)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(*cache["arguments"])
        return cache["built"]

    return get_or_build


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file on the driver. A relative path is resolved against ``TOKENIZER_DIR``, if that is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class MemoCache(dict):
    """A bounded memoization cache. Unlike with ``lru_cache``, a cache hit is a plain dictionary lookup."""

    def __init__(self, func: Callable, limit: int = MAX_CACHE_ENTRIES):
        self.function, self.limit = func, limit

    def __missing__(self, key: Hashable) -> object:
        """Compute the result and cache it, unless the key is a long string.

        When the cache is full, evict the newest entries, because frequent words tend to be seen early.
        """
        value = self.function(key)
        if len(self) >= self.limit:
            for _ in range(self.limit // 4 + 1):
                self.popitem()
        if not isinstance(key, (str, bytes)) or len(key) <= 64:
            self[key] = value
        return value
