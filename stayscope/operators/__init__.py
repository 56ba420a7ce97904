"""Reusable operators parameterised by key and column names: deduplication, type-2 history, checks, time series."""
