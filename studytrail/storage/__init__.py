"""Storage layer for results: Parquet tables and their catalog entries."""
