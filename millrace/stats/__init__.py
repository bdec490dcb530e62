"""Summary statistics, quantiles, correlations and hypothesis tests."""
