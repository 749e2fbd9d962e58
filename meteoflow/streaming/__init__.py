"""Structured Streaming versions of the loads and of the continuously maintained tables."""
