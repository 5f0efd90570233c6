"""Predefined queries that take ``(spark, data_dir)`` and run on a directory of the standard tables.

Each query that can be expressed in SQL is followed by its DuckDB equivalent; the tests check that the results match.
"""
