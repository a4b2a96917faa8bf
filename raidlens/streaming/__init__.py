"""Structured Streaming jobs over a feed of landed payload lines."""
