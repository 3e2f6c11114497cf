"""Batch analyses of a stored feed.

Each analysis is a DataFrame transformation, paired with a ``(spark, data_dir)`` entry point that
runs it on a data directory with default settings.
"""
