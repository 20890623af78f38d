"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

A query passes the input tables and default business parameters to the operators and jobs. Queries that write files
also take `out_dir`, which defaults to a new scratch folder. Where a query can be expressed in SQL, `sql/` contains a
DuckDB reference implementation that the tests compare it against.
"""
