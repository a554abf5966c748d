"""Structured Streaming versions of the continuous monitors."""
