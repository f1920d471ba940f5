"""Readers for raw log, song and CSV files, and for existing tables."""
