"""Readers for the stored inputs: survey extracts, tier sources, responses, files."""
