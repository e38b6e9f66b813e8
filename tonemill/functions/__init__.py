"""Column expressions composed from Spark built-in functions, for both batch and streaming DataFrames."""
