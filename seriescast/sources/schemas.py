"""Explicit schemas for the input tables. Nothing is inferred, so schema drift fails instead of changing types."""

SCHEMAS = {
    "stocks": "ticker string, stock_name string",
    "daily_bars": (
        "ticker string, bar_date date, open_px double, high_px double, low_px double, close_px double, "
        "adj_close double, volume bigint, fetched_at timestamp"
    ),
    "bar_files": "file_id bigint, ticker string, fetched_at timestamp, body string",
    "trades": "trade_id bigint, ticker string, trade_ts timestamp, price double, quantity bigint",
    "experiments": "experiment_id string, experiment_name string, creation_ts timestamp, lifecycle string",
    "runs": (
        "run_id string, experiment_id string, run_name string, start_ts timestamp, end_ts timestamp, status int, "
        "lifecycle string"
    ),
    "run_params": "run_id string, param_key string, param_value string",
    "run_tags": "run_id string, tag_key string, tag_value string",
    "run_metrics": "run_id string, metric_key string, logged_at timestamp, metric_value double, step int",
    "store_files": "file_path string, modified_at timestamp, body string",
    "saved_models": (
        "run_id string, artifact_path string, saved_at timestamp, input_size int, hidden_size int, num_layers int, "
        "weights array<float>"
    ),
    "api_requests": "request_id bigint, received_at timestamp, endpoint string, ticker string, n_days string",
}

# Schema of the bar table that CSV files are merged into. file_id identifies a bar's source file, if any.
MERGED_BARS_SCHEMA = f"{SCHEMAS['daily_bars']}, file_id bigint"


def get_column_names(table_name: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
