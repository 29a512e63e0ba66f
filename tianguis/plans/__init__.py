"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output accept ``out_dir``, which defaults to a new subdirectory of the session's
checkpoint directory. The ``*_sql`` modules contain equivalent DuckDB queries for the tests.
"""
