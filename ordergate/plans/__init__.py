"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that run a job write its
output to a new directory under `spark.checkpoint.dir`; call the job directly to choose the path.
The `*_sql` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
