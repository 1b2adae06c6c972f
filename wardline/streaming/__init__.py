"""Structured Streaming jobs: incremental feed files, live alerts and live gate counts."""
