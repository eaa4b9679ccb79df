"""Structured Streaming jobs that process changes as they arrive."""
