"""Job entry points. Each takes a SparkSession, an input path and an optional warehouse path."""
