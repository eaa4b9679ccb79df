"""Silver layer: SCD Type 2 history built from successive snapshots or a change log."""
