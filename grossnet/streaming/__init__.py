"""Structured Streaming jobs over the sales corrections feed."""
