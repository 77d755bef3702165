"""Data sources and sinks: delimited files, Parquet extracts and warehouse tables."""
