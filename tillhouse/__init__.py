"""A retail sales warehouse on Spark: ingestion, validation, staging, aggregation and analytics."""

__version__ = "0.1.0"
