"""Structured Streaming versions of ingest and of incremental aggregates."""
