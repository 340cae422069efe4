"""Structured Streaming versions of the batch load, and incrementally updated materialized views."""
