"""Predefined jobs and reports over a data folder.

Each query is a function of ``(spark, data_dir)`` that runs the library's jobs on the folder's
tables and returns a DataFrame. Any output is written to a new path in the shared folder.
Where the result can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to the function holds
the equivalent DuckDB query, and the tests compare the two.
"""
