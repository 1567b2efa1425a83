"""Structured Streaming jobs over the member event log."""
