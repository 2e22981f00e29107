"""Structured Streaming jobs over the admission change feed."""
