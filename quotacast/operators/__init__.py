"""DataFrame operators: reshaping, forecasting, allocation, backtests, diagnostics and loading."""
