"""Structured Streaming jobs: file-by-file feed ingest and hit-stream processing."""
