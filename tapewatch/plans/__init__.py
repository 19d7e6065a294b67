"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)``. Queries that can be expressed in SQL have a
constant with the equivalent DuckDB query, and the tests check that both return the same result.
"""
