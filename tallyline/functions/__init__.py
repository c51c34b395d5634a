"""Column expressions shared by all jobs, using only Spark built-in functions."""
