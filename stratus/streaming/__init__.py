"""Structured Streaming forms of the log, metric and export jobs."""
