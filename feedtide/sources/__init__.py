"""Readers for stored tables, file streams, raw feed lines and saved text files."""
