"""Readers for the landing tables, raw event files at any folder depth and geography CSVs."""
