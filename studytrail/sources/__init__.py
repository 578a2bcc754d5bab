"""Source tables and their ingestion from the schools' CSV exports."""
