"""Predefined queries over a warehouse folder, each a function `(spark, folder) -> DataFrame`.

Queries that fit a model or produce side outputs write them to scratch space, or to the new folder
`keep` if one is given.

If a query can be expressed in SQL, the `<NAME>_SQL` constant next to it holds a DuckDB reference
implementation, written for clarity rather than performance. The tests compare the two results.
"""
