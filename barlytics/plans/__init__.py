"""Predefined queries: each takes ``(spark, data_dir)`` and calls the library with its default settings.

Where a query can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests
compare the two results.
"""
