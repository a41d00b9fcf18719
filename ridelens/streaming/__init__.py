"""Incremental maintenance: Structured Streaming jobs and batch upserts of keyed tables."""
