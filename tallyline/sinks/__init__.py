"""Sinks for CSV files, full-refresh tables and incremental tables."""
