"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of input tables.

Queries that write data use a new directory under ``spark.checkpoint.dir`` and return the output
read back from it. Each ``*_sql`` module holds equivalent DuckDB SQL, used as a reference in tests.
"""
