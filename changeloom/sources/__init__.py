"""Data ingestion: CDC feeds, JSON envelopes, landing, database extracts and lake directories."""
