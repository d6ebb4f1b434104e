"""Incremental loads and running aggregates with Structured Streaming."""
