"""Structured Streaming jobs: incremental load, graph streams and load progress."""
