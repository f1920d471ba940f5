"""Transformations that build dimension, fact and query tables from staged rows.

Everything here maps DataFrames to DataFrames; the jobs in ``plans`` and ``streaming`` write them.
"""
