"""Streaming jobs over the sales call log."""
