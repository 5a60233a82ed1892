"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is treated as read-only. Queries that write output use a new directory under
``spark.checkpoint.dir`` and return the data they wrote. The ``*_sql`` modules provide equivalent
DuckDB SQL for independent validation.
"""
