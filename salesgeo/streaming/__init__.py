"""Structured Streaming jobs, write-once batch outputs and incremental country totals."""
