"""DataFrame transformations that process all tickers or runs at once."""
