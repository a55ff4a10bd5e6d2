"""Predefined queries over a directory of Parquet extracts. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that wrap a job run it in a temporary warehouse on shared storage and return its output table. Each module has
a companion `_sql` module with reference implementations in DuckDB SQL, which the tests compare against.
"""
