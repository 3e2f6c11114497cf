"""Feed-level analyses: volume, data quality, raw lines and stored captures."""
