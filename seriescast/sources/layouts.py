"""Storage layouts of the output tables. Unlisted tables default to unpartitioned Parquet with no primary key."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableLayout:
    """File format, partitioning and primary key of an output table.

    A table with a ``key`` supports upserts. For each key, the row with the highest ``version`` columns is kept, or the
    last row written if there are no version columns. A summary table is a small table that a stream updates
    continuously. Only summary tables are compacted periodically, to keep reads cheap.
    """

    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    is_summary: bool = False
    partition_by: str | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


_JSON_LAYOUT = TableLayout(
    format="json", options={"ignoreNullFields": "false", "mode": "FAILFAST"}
)

# Adjacent sequences share long runs of values, which compress better without dictionary encoding.
_NO_DICTIONARY_LAYOUT = TableLayout(options={"parquet.enable.dictionary": "false"})

TABLE_LAYOUTS = {
    # Prices
    "daily_bars": TableLayout(
        key=("ticker", "bar_date"), version=("fetched_at", "file_id")
    ),
    "rejected_lines": TableLayout(key=("file_id", "line_no")),
    "trade_bars": TableLayout(key=("ticker", "bar_date")),
    "indicators": TableLayout(key=("ticker", "bar_date")),
    "latest_indicators": TableLayout(key=("ticker",), is_summary=True),
    "train_sequences": _NO_DICTIONARY_LAYOUT,
    "val_sequences": _NO_DICTIONARY_LAYOUT,
    # Runs
    "runs": TableLayout(key=("run_id",)),
    "run_params": TableLayout(key=("run_id", "param_key")),
    "run_tags": TableLayout(key=("run_id", "tag_key")),
    "saved_models": TableLayout(key=("run_id",)),
    "run_log": TableLayout(partition_by="ticker_folder"),
    "search_losses": TableLayout(
        key=("ticker", "run_id"),
        version=("step", "logged_at", "best_val_loss"),
        is_summary=True,
    ),
    "served_runs": TableLayout(key=("ticker",), is_summary=True),
    "training_progress": TableLayout(key=("run_id",), is_summary=True),
    # Serving
    "published_forecasts": TableLayout(key=("ticker", "as_of", "step")),
    "latest_forecasts": TableLayout(key=("ticker",), is_summary=True),
    "request_traffic": TableLayout(key=("hour_start", "outcome"), is_summary=True),
    "stock_list": _JSON_LAYOUT,
    "validation_documents": _JSON_LAYOUT,
    "validation_errors": _JSON_LAYOUT,
    "forecast_documents": _JSON_LAYOUT,
    "forecast_errors": _JSON_LAYOUT,
}
