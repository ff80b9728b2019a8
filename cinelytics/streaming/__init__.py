"""Structured Streaming jobs over arriving ratings and tags."""
