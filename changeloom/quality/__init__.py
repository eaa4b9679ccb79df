"""Data tests, constraint checks, reconciliation and load monitoring."""
