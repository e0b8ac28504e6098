"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of raw tables.

Queries that run a write job write to a new directory under ``spark.checkpoint.dir`` and return the
output read back from it. Each ``*_sql`` module provides DuckDB SQL reference implementations of the
corresponding module's queries, which the tests compare against the Spark results.
"""
