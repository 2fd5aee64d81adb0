"""Predefined queries: each takes a SparkSession and the input directory and returns a DataFrame.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the
output written there. The input tables are never modified.

Most queries have a matching ``<NAME>_SQL`` constant: an independent reference implementation in
DuckDB SQL, over views named after the input tables. The tests compare the two results.
"""
