"""Structured Streaming ingest and live trip views."""
