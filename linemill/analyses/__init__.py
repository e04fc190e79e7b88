"""Batch analyses, one module per data domain. Each maps typed DataFrames to a DataFrame."""
