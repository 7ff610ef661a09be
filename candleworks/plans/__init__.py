"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Queries that run a job use a fresh scratch directory and return the job's stored output. Where a query
can be expressed in plain SQL, ``<function>.sql`` next to it holds the equivalent, and the tests
compare the two results.
"""
