"""Structured Streaming sinks, the bronze ingest and stream snapshots."""
