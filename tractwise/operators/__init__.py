"""Reusable DataFrame operators: joins, aggregates, quantiles, resampling, ordering."""
