"""Streaming jobs over the raw review feed and landing CSV files."""
