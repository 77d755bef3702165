"""Ingest delivered files into the raw tables: loads, merges, quarantine and file validation."""
