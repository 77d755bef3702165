"""Data quality for the raw tables: profiling, key and type checks, and reporting."""
