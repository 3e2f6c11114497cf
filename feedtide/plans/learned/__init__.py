"""Models trained on the feed to capture patterns that static lexicons and counts miss."""
