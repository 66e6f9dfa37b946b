"""Column expressions and join helpers that use only built-in Spark functions."""
