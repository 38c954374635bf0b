"""Predefined queries. Each takes a session and a data folder (see ``sources.folder``) and returns a DataFrame.

A query that runs a job with outputs gives it a new scratch directory and returns what the job wrote
there. ``sql`` contains independent DuckDB implementations, which the tests use as a reference for
the query results.
"""
