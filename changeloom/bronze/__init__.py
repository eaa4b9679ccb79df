"""Bronze layer: typed replicas of the source tables, maintained by upserts on the primary key."""
