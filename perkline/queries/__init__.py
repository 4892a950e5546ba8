"""Queries that run each job with default settings, given a SparkSession and a source table directory.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To persist layers or
streams across runs, call the underlying job with your own paths.

The ``*_sql`` modules define equivalent DuckDB SQL, which the tests compare against the Spark results.
"""
