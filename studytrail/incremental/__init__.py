"""Incremental table updates from batches of new log rows, avoiding a full refresh."""
