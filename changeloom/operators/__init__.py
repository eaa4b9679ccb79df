"""Reusable relational DataFrame operators that handle skewed keys."""
