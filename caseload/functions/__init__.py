"""Column expressions composed of Spark built-in functions. Each takes the name of its input column."""
