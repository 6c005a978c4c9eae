"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Where a query can be expressed in SQL, a constant next to the function holds the DuckDB equivalent. Tests
compare the Spark result against this reference implementation. Queries that write tables or models use
scratch space; the functions in ``jobs`` and ``streaming`` take persistent paths.
"""
