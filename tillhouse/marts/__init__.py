"""The sales mart: full builds, incremental updates and reconciliation."""
