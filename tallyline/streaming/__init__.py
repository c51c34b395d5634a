"""Structured Streaming jobs that update stored tables as order files arrive.

Refunds, corrections and misdated lines arrive weeks late and must not be dropped, so no job sets a watermark.
State is instead bounded by the lifetime of each monthly table: use a separate output directory per month.
"""
