"""Structured Streaming jobs: incremental keyword counts, export loading and city scores."""
