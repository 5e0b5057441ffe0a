"""Structured Streaming versions of the batch steps, for continuously arriving data."""
