"""Trends and sentiment for a live feed of short posts, on Spark DataFrames and streams."""

__version__ = "0.1.0"
