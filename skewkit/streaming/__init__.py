"""Structured Streaming jobs over the visit log."""
