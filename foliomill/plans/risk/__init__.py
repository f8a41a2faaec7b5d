"""Return and risk metrics for accounts, tickers and asset classes."""
