"""Structured Streaming loads over delivered extract files."""
