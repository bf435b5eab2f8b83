"""Embedding validation and conversion from Arrow arrays to NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_embedding() -> Column:
    """Return whether ``embedding`` is a non-null, non-zero vector with only finite components."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def as_matrix(
    list_array: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        np.asarray(pc.list_flatten(list_array))
        .astype(dtype, copy=False)
        .reshape(len(list_array), -1)
    )
