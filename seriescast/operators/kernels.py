"""The bridge between one packed Spark row and a numpy function."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

FLOATS = pa.list_(pa.float32())
DOUBLES = pa.list_(pa.float64())


def _cells(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_floating(column.type.value_type):
        return (
            cell.values.to_numpy(zero_copy_only=False) if cell.is_valid else None
            for cell in column
        )
    return (cell.as_py() for cell in column)


def row_udf(returns: pa.DataType) -> Callable[[Callable], Callable[..., Column]]:
    """Turn a function of one row's values into an Arrow UDF.

    Arrays of floating-point numbers arrive as numpy views of the Arrow buffers. A row with a null argument gives null
    without a call. The UDF is declared non-deterministic because the optimiser would otherwise copy it into the filter
    that it infers for an ``explode``, and so run it twice.
    """

    def to_udf(function: Callable) -> Callable[..., Column]:
        def apply(*columns: pa.Array) -> pa.Array:
            rows = zip(*map(_cells, columns))
            return pa.array(
                [
                    None if any(cell is None for cell in row) else function(*row)
                    for row in rows
                ],
                returns,
            )

        apply.__name__ = function.__name__

        # A UDF binds itself to the first session that uses it, so each call makes its own.
        def call(*arguments: Column | str) -> Column:
            return F.arrow_udf(apply, from_arrow_type(returns)).asNondeterministic()(
                *arguments
            )

        call.__doc__ = function.__doc__
        return call

    return to_udf
