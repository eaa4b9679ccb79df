"""Batch write operations, equivalent to applying requests sequentially in call order."""
