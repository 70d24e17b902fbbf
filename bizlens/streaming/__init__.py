"""Structured Streaming jobs over arriving uploads."""
