"""Predefined queries on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

These use the default parameters and read the export directly. For custom parameters or a stored
warehouse, call the underlying operators. ``sql`` contains the equivalent queries in plain SQL.
"""
