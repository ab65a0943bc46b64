"""Structured Streaming jobs: continuous bronze ingest and the daily rollup."""
