"""Readers: stored tables, CSV files and delivered CSV lines."""
