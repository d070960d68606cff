"""Batch jobs, grouped by domain.

A job is a function `job(spark, tables_dir, ...)` that returns its result as a DataFrame. A job that
writes output also takes `output_dir`, which defaults to a new subfolder of the shared folder.
Each domain's `sql` module contains equivalent DuckDB queries that the tests use as a reference.
"""
