"""Structured Streaming jobs over reading lines as they land."""
