"""Salesperson, store, product and order analytics that supplement the daily reports."""
