"""Column-expression helpers built on Spark's built-in functions."""
