"""Interaction graph analysis: reposts, reply threads, mentions and communities."""
