"""Batch jobs.

Functions named ``run_*`` are entry points that take input and output paths. Functions that take
``(spark, data_dir)`` run a job on a directory of the standard tables and return its result.
The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as references.
"""
