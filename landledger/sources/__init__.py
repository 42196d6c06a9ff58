"""Readers for input tables, run folders and the CSV files in them."""
