"""Operators that Spark lacks, or whose built-in versions process an entire group in one task."""
