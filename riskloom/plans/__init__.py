"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Anything a query writes goes to a new temporary directory under ``spark.checkpoint.dir`` that lasts until the
application ends; the underlying jobs take persistent directories instead. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as a reference.
"""
