"""Data quality checks on the sources, and a quarantine for rows that fail them."""
