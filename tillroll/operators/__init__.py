"""DataFrame operators: profiling, chart numbers, quantiles, ranking, rates and currency."""
