"""Models fitted on warehouse data: demand, price response, returns, seasonality, product classes."""
