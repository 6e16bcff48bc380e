"""Restartable Structured Streaming jobs over a feed of posts."""
