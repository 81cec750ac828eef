"""End-to-end jobs. Each takes a SparkSession and the directory of input tables, and returns its result.

Jobs that write tables take an ``output_dir``, which defaults to a new directory in shared storage.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as reference implementations.
"""
