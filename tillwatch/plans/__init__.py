"""Predefined queries over a directory of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or run streams
use a new warehouse under ``spark.checkpoint.dir``, so calls are isolated from each other.
"""
