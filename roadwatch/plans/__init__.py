"""Predefined queries: each takes ``(spark, data_dir)``, reads the input tables there and returns a DataFrame.

Queries that can be expressed in SQL have a companion constant with the equivalent DuckDB query. That
reference SQL is written for readability rather than scale, and the tests check the query's results against it.
"""
