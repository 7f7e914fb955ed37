"""Preparation of text corpora: mixing, deduplication, filtering, scoring and archives."""
