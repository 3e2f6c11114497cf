"""Jobs that monitor the feed over time and emit counts, pairs and alerts."""
