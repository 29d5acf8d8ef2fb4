"""Structured Streaming jobs over landed census loads and scoring requests."""
