"""Structured Streaming jobs over the item extract."""
