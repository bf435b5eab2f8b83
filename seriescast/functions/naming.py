"""Column expressions for experiment names, model names, directory names and stock display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default experiment name prefix, and the session config key that overrides it for all jobs.
EXPERIMENT_PREFIX = "Forecasting"
EXPERIMENT_PREFIX_KEY = "spark.seriescast.experimentPrefix"


def _stock_name() -> Column:
    return F.nullif(F.col("stock_name"), F.lit(""))


def experiment_suffix() -> Column:
    """Return a stock's experiment name without the prefix."""
    return F.concat_ws("_", "ticker", F.translate(_stock_name(), " ", "_"))


def add_prefix(prefix: str, suffix: Column) -> Column:
    """Return 'PREFIX/SUFFIX'. A trailing slash on the prefix is optional."""
    return F.concat(F.lit(prefix.removesuffix("/") + "/"), suffix)


def experiment_name(prefix: str = EXPERIMENT_PREFIX) -> Column:
    """'Forecasting/TICKER_Stock_Name', or 'Forecasting/TICKER' for a stock without a name."""
    return add_prefix(prefix, experiment_suffix())


def stock_label() -> Column:
    """Return the display label that users select a stock by."""
    return F.concat_ws(" \N{EM DASH} ", "ticker", _stock_name())


def model_name() -> Column:
    """Return the ticker with '=' removed, '.' replaced by '_' and '_lstm' appended. Different tickers can collide."""
    return F.concat(F.translate("ticker", ".=", "_"), F.lit("_lstm"))


def safe_folder_name(col_name: str) -> Column:
    """Return a filesystem-safe name: the percent-encoded value, or the value's SHA-256 hash if that is too long."""
    encoded = F.url_encode(col_name)
    return F.when(F.length(encoded) <= 64, encoded).otherwise(F.sha2(col_name, 256))
