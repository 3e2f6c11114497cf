"""Sinks that commit each micro-batch atomically and exactly once."""
