"""Jobs for historical data: incrementally updated tables, owner history and report backfills."""
