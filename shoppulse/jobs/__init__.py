"""Spark jobs, organized into one package per domain.

A job is a function that takes ``(spark, data_dir, out_dir=None, ...)`` and returns its main result.
The ``.sql`` files alongside the code are equivalent DuckDB reference queries used by the tests.
"""
