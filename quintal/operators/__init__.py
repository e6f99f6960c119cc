"""DataFrame operators: cleaning, market aggregates, profiling, gates, splits."""
