"""Structured Streaming jobs that keep keyed tables and counts current as requests arrive."""
