"""Parsing of downloaded CSV price files.

Each file defines its own columns in either a one-line header or a three-line, two-level header. Spark's CSV reader
applies one schema per read, so instead each file's header is parsed into column indexes that are attached to its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.numbers import DECIMAL_PATTERN, is_finite, cast_if_matches
from seriescast.settings import BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Maps each bar column to its header name in the downloaded CSV files.
CSV_HEADERS = {
    "open_px": "Open",
    "high_px": "High",
    "low_px": "Low",
    "close_px": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse files into one typed row per data line. A file with no data lines yields one row with a null ``line_no``.

    ``problem`` is null for valid lines, and ``text`` holds the raw text of rejected ones. ``line_no`` is the 1-based
    index among the file's data lines.
    """
    fields = F.col("fields")
    raw_values = {
        name: F.nullif(F.get(fields, F.col(f"{name}_at")), F.lit(""))
        for name in BAR_VALUE_COLUMNS
    }
    parsed = _split_data_lines(files).withColumns(
        {
            "bar_date": cast_if_matches(
                F.get(fields, 0), "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"
            ),
            **{
                name: cast_if_matches(raw_values[name], DECIMAL_PATTERN, "double")
                for name in PRICE_COLUMNS
            },
            "volume": cast_if_matches(raw_values["volume"], "[0-9]{1,18}", "bigint"),
        }
    )
    reject_reason = (
        F.when(F.isnull("line"), F.coalesce("file_problem", F.lit("no_data")))
        .when(F.size(fields) != F.col("n_fields"), "wrong_field_count")
        .when(F.isnull("bar_date"), "bad_date")
    )
    for name, raw_value in raw_values.items():
        reject_reason = reject_reason.when(
            raw_value.isNotNull() & ~is_finite(name).eqNullSafe(True), f"bad_{name}"
        )
    return parsed.withColumn("problem", reject_reason).select(
        "file_id",
        "ticker",
        "fetched_at",
        (F.col("position") + 1).alias("line_no"),
        "bar_date",
        *BAR_VALUE_COLUMNS,
        "problem",
        F.when(F.isnotnull("problem"), F.coalesce("line", "first_line")).alias("text"),
    )


def _split_data_lines(files: DataFrame) -> DataFrame:
    """Deduplicate files and explode them into data lines split into ``fields``, with column indexes in ``NAME_at``."""
    header = F.col("header")
    is_valid_header = (
        header[0].isin("Date", "Price")
        & F.array_contains(header, "Close")
        & (F.size(F.array_distinct(header)) == F.size(header))
    )
    first_data_line = F.when(header[0] == "Price", 4).otherwise(2)
    return (
        files.dropDuplicates(["file_id"])
        .withColumn("lines", F.array_remove(F.split("body", r"\r?\n"), ""))
        .withColumn("header", F.split(F.get("lines", 0), ","))
        .select(
            "file_id",
            "ticker",
            "fetched_at",
            F.get("lines", 0).alias("first_line"),
            F.when(header.isNull(), "empty")
            .when(~is_valid_header, "bad_header")
            .alias("file_problem"),
            F.size(header).alias("n_fields"),
            *[
                (F.array_position(header, csv_name) - 1).cast("int").alias(f"{c}_at")
                for c, csv_name in CSV_HEADERS.items()
            ],
            F.when(
                is_valid_header, F.slice("lines", first_data_line, F.size("lines"))
            ).alias("data"),
        )
        .select("*", F.posexplode_outer("data").alias("position", "line"))
        .withColumn("fields", F.split("line", ","))
    )


def select_valid_bars(lines: DataFrame) -> DataFrame:
    """Return one bar per file and date, keeping the last valid line."""
    return (
        lines.where(F.isnull("problem"))
        .groupBy("file_id", "bar_date", "ticker", "fetched_at")
        .agg(*[F.max_by(name, "line_no").alias(name) for name in BAR_VALUE_COLUMNS])
        .select("file_id", "bar_date", "ticker", *BAR_VALUE_COLUMNS, "fetched_at")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the files and lines to quarantine, with the rejection reason."""
    return lines.where(F.isnotnull("problem")).select(
        "file_id", "ticker", "line_no", F.col("problem").alias("reason"), "text"
    )


def summarise_files(lines: DataFrame) -> DataFrame:
    """Return each file's parse status, valid and invalid line counts, and date range."""
    is_valid = F.isnull("problem")
    is_file_level = F.isnull("line_no")
    failure_status = F.coalesce(
        F.when(F.bool_or(F.col("problem") == "empty"), "empty"),
        F.when(F.bool_or(F.col("problem") == "bad_header"), "bad_header"),
        F.lit("no_data"),
    )
    return lines.groupBy("file_id", "ticker").agg(
        F.when(F.bool_or(is_valid), "ok").otherwise(failure_status).alias("status"),
        F.count_if(is_valid).alias("good_lines"),
        F.count_if(~is_valid & ~is_file_level).alias("bad_lines"),
        F.min(F.when(is_valid, F.col("bar_date"))).alias("first_date"),
        F.max(F.when(is_valid, F.col("bar_date"))).alias("last_date"),
    )
