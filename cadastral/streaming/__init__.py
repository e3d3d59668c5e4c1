"""Structured Streaming jobs over arriving files and archives."""
