"""Readers and parsers that turn raw lines and stored tables into typed DataFrames."""
