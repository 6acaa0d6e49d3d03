"""Batch job entry points.

Every job takes a Spark session and a source directory and returns its result as a DataFrame. Jobs
that write output also accept an output directory, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the
tests use as reference implementations.
"""
