"""Structured Streaming jobs that incrementally update scores and metrics."""
