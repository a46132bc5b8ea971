"""Structured Streaming jobs over the status log."""
