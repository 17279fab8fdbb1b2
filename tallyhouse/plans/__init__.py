"""Reports and batch jobs, organized by business domain.

In each domain package, the report modules contain DataFrame transformations, ``jobs`` reads and
writes the given directories, ``queries`` runs each report on a directory of raw tables as
``query(spark, data_dir)``, and ``sql`` holds the equivalent DuckDB queries used by the tests.
"""
