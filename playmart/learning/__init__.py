"""Spark ML models trained on features aggregated in Spark."""
