"""Row-level column expressions, which work the same on batch and streaming DataFrames."""
