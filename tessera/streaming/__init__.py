"""Structured Streaming jobs with an idempotent keyed Parquet sink."""
