"""CDC pipelines for bronze replicas, SCD Type 2 history and gold marts on Apache Spark."""

__version__ = "0.1.0"
