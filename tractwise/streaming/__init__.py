"""Structured Streaming jobs that keep keyed tables current as stored fetches arrive."""
