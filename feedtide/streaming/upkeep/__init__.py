"""Streaming jobs for feed ingestion and incremental table maintenance."""
