"""Structured Streaming jobs over the usage-message topic."""
