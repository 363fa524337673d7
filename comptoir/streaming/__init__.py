"""Structured Streaming jobs over the order landing log."""
