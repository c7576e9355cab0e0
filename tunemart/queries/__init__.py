"""Predefined queries: functions that take a SparkSession and a data directory and return a DataFrame.

The directory contains the input logs, named as defined in ``inputs``. Queries that run a job write
to a new scratch directory that exists for the lifetime of the application. Each query module has a
``_sql`` counterpart with the equivalent queries in DuckDB SQL.
"""
