"""Query functions for notebooks and ad-hoc use, each taking a SparkSession and an input folder.

A query that wraps a job runs the entire job and writes its outputs to a new folder under
``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL,
which the tests use as a reference implementation.
"""
