"""The gold layer: dimensions, facts, reports, listings and document exports."""
