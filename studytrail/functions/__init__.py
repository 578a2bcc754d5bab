"""Column expressions and SQL helpers that use only Spark built-in functions."""
