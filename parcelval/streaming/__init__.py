"""Structured Streaming jobs over recorded sales arriving as files."""
