"""Predefined job runs: each query takes a session and a directory of input tables and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define the
expected results in DuckDB SQL, and the tests compare the two.
"""
