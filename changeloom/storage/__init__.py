"""Restart-safe writes to plain Parquet directories."""
