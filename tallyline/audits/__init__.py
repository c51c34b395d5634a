"""Data quality checks for input tables and attribution results."""
