"""Usage, trend and co-occurrence analysis of hashtags and phrases."""
