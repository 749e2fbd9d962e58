"""Readers for landed and stored tables, and the HTTP JSON source."""
