"""Structured Streaming jobs over upload landing rows."""
