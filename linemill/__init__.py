"""Spark jobs for text, forum comments, page counts, weather, web logs and link graphs."""

__version__ = "0.1.0"
