"""Jobs that ingest downloads, CSV files and trades into daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import cached, materialize, run_concurrently
from seriescast.operators.bars import (
    BAR_KEY,
    BAR_VERSION,
    upsert_bars,
    deduplicate_downloads,
    deduplicate_file_bars,
)
from seriescast.operators.payouts import restate_closes
from seriescast.operators.trades import rejected_trades, summarise_trades, trade_bars
from seriescast.sources.bar_files import (
    summarise_files,
    select_valid_bars,
    parse_lines,
    rejected_lines,
)
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.schemas import MERGED_BARS_SCHEMA
from seriescast.sources.tables import Workspace


def current_bars(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate downloads to the latest bar per ticker and date, and add its download count.

    Writes ``daily_bars``, which other jobs can read in place of the raw downloads.
    """
    downloads = InputTables(spark, data_dir)["daily_bars"]
    download_counts = downloads.groupBy(BAR_KEY).agg(
        F.count_distinct("fetched_at").alias("downloads")
    )
    return Workspace(spark, out_dir).publish(
        daily_bars=deduplicate_downloads(downloads).join(download_counts, BAR_KEY)
    )


def align_payout_basis(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Restate adjusted closes downloaded on different dates to the latest payout basis, as if from a single download.

    ``unlinked`` flags a date when no single download has prices for both it and the next priced date, so a payout
    between the two would be missed. Dates without a positive close and adjusted close have no adjustment factor.
    Writes ``restated_history``.
    """
    return Workspace(spark, out_dir).publish(
        restated_history=restate_closes(InputTables(spark, data_dir)["daily_bars"])
    )


def load_bar_files(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Parse downloaded CSV files into typed bars, one per file and date.

    Writes ``file_bars``, and ``rejected_lines`` with the rejection reason for each invalid file and line.
    """
    with cached(parse_lines(InputTables(spark, data_dir)["bar_files"])) as lines:
        return Workspace(spark, out_dir).publish(
            file_bars=select_valid_bars(lines), rejected_lines=rejected_lines(lines)
        )


def bar_file_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report each downloaded file's status and invalid line count, so failed downloads can be retried."""
    return summarise_files(parse_lines(InputTables(spark, data_dir)["bar_files"]))


def read_downloaded_bars(tables: InputTables) -> DataFrame:
    """Return the latest downloaded bar per ticker and date, with a null ``file_id`` to match the merged bars schema."""
    return deduplicate_downloads(
        tables["daily_bars"], F.lit(None).cast("bigint").alias("file_id")
    )


def upsert_files(tables: InputTables, out: Workspace) -> tuple[DataFrame, DataFrame]:
    """Upsert new bars from the downloads and files into ``daily_bars``, and quarantine invalid lines.

    Returns the merged bars and the files' latest bar per ticker and date. Idempotent: rerunning with the same input,
    after success or a failure at any point, performs only the missing writes.
    """
    with cached(parse_lines(tables["bar_files"])) as lines:
        incoming_bars = materialize(deduplicate_file_bars(select_valid_bars(lines)))
        bars, _ = run_concurrently(
            out.spark,
            lambda: out.table("daily_bars", MERGED_BARS_SCHEMA).merge(
                upsert_bars(read_downloaded_bars(tables), incoming_bars)
            ),
            lambda: out.table("rejected_lines").merge(rejected_lines(lines)),
        )
    return bars, incoming_bars


def merge_bar_files(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded files into the bar table. Newer downloads overwrite older ones and stale files have no effect.

    Returns every bar with its source file and merge action: 'inserted' if the input files added it, 'updated' if they
    replaced a downloaded bar, or 'kept' otherwise. Writes ``daily_bars`` and ``rejected_lines``.
    """
    tables = InputTables(spark, data_dir)
    bars, incoming_bars = upsert_files(tables, Workspace(spark, out_dir))
    existing_keys = read_downloaded_bars(tables).select(
        *BAR_KEY, F.lit("updated").alias("effect")
    )
    incoming_versions = incoming_bars.select(
        *BAR_KEY, F.struct(*BAR_VERSION).alias("offer")
    ).join(existing_keys, BAR_KEY, "left")
    action = F.when(
        F.col("offer") == F.struct(*BAR_VERSION),
        F.coalesce("effect", F.lit("inserted")),
    ).otherwise("kept")
    return bars.join(incoming_versions, BAR_KEY, "left").select(
        *bars.columns, action.alias("action")
    )


def bars_from_trades(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Aggregate individual trades into one bar per ticker and UTC date.

    Writes ``trade_bars``, and ``rejected_trades`` for trades without a positive price and quantity.
    """
    out = Workspace(spark, out_dir)
    with cached(summarise_trades(InputTables(spark, data_dir)["trades"])) as summary:
        return out.publish(
            trade_bars=trade_bars(summary), rejected_trades=rejected_trades(summary)
        )
