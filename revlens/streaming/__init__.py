"""Structured Streaming jobs over review exports arriving as files."""
