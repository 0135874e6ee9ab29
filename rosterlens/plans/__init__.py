"""Predefined queries: functions that take a Spark session and a directory of input tables.

Each query calls the library with the input tables and the standard reporting months. Queries that
write data use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in
SQL, a ``*_SQL`` constant next to the query holds a straightforward, unoptimised DuckDB reference
implementation, and the tests compare the two.
"""
