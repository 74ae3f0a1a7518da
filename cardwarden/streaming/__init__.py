"""Structured Streaming jobs that incrementally update alerts and metrics."""
