"""Structured Streaming jobs over the comment feed (static dimension tables)."""
