"""Structured Streaming jobs over arriving flight-status pages and records."""
