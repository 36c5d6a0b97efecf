"""Predefined jobs for the shop tables.

Each job takes a Spark session and a directory of ``NAME.parquet`` tables, and returns a DataFrame.
Any output is written to a new directory under ``spark.checkpoint.dir``. Each job module has a matching
``_sql`` module that computes the same results in DuckDB SQL, as an independent reference for the tests.
"""
