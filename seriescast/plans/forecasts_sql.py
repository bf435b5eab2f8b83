"""DuckDB SQL equivalent of the ``forecasts`` output that does not require model inference."""

STOCK_LIST = """
SELECT ticker, stock_name, if(stock_name <> '', ticker || ' \N{EM DASH} ' || stock_name, ticker) AS label FROM stocks
"""
