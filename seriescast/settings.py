"""Constants for the models, the hyperparameter search and the forecast service."""

PRICE_COLUMNS = ("open_px", "high_px", "low_px", "close_px", "adj_close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
OHLCV_COLUMNS = ("open_px", "high_px", "low_px", "close_px", "volume")

# Features in model input order, mapped to their scaled column names. The close comes first because autoregressive
# forecasting feeds each prediction back into that position.
FEATURES = {
    "close_px": "s_close",
    "day_of_week": "s_day_of_week",
    "month_no": "s_month",
    "volume": "s_volume",
    "ret": "s_ret",
    "ma20": "s_ma20",
    "ma50": "s_ma50",
    "volatility": "s_volatility",
    "rsi": "s_rsi",
}

TRADING_DAYS_PER_YEAR = 252
RSI_DAYS = 14

# Input rows per sequence, and the percentage of each stock's sequences, oldest first, in the training split.
LOOKBACK = 60
TRAIN_PERCENT = 90

# History periods: one for search and serving, and a longer, dividend-adjusted one for fixed-hyperparameter training.
SEARCH_PERIOD = "5y"
ADJUSTED_PERIOD = "20y"
MIN_ADJUSTED_BARS = 120

# Hyperparameter search space. Bounds are inclusive.
HIDDEN_SIZE_RANGE = (16, 128)
NUM_LAYERS_RANGE = (1, 3)
LEARNING_RATE_RANGE = (1e-4, 1e-2)
BATCH_SIZES = (16, 32, 64)
HYPERPARAM_NAMES = ("hidden_size", "num_layers", "lr", "batch_size")

SEED = 42
TRIALS = 5
EPOCHS = 10
BATCH_SIZE = 32

# Number of completed trials required before pruning starts, and the first epoch at which a trial can be pruned.
PRUNING_STARTUP_TRIALS = 5
PRUNING_START_EPOCH = 5

# Run status codes. STOPPED covers both failed and pruned runs.
RUNNING, FINISHED, STOPPED, KILLED = 1, 3, 4, 5

# Forecast horizons in business days: the default, the maximum, and the shortest that gets a low-reliability warning.
HORIZON = 5
MAX_HORIZON = 40
LOW_RELIABILITY_HORIZON = 30
