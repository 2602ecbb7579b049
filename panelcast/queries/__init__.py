"""Predefined queries, each taking a SparkSession and a directory of Parquet tables.

Queries that write files use a new folder under ``spark.checkpoint.dir``. Each module has a
companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
