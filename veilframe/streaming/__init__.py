"""Structured Streaming jobs over the change feed of the user table."""
