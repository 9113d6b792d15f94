"""Structured Streaming jobs over arriving payment and rental files."""
