"""Ready queries over a folder of standard tables.

Each query is a function ``(spark, root) -> DataFrame`` that reads the tables
it needs below ``root`` and returns the lazily planned result.  Where the
result can be stated in plain SQL, the module also holds that SQL (written for
DuckDB over views named like the tables), used to test the query.
"""
