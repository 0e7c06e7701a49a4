"""Column-level helpers; every one is a Spark built-in expression."""
