"""Structured Streaming jobs over the broker feeds."""
