"""Structured Streaming jobs over landing files and bronze."""
