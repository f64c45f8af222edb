"""Readers that load tables, XML responses and CSV files into typed DataFrames."""
