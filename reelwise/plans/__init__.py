"""Predefined queries. Each takes a SparkSession and a directory with the tables in :mod:`reelwise.sources.tables`.

Queries that output tables or models write them to a new scratch directory. To retain the output, call the job in
:mod:`reelwise.jobs` or :mod:`reelwise.streaming` with your own path. Each ``*_sql`` module contains DuckDB reference
queries for the corresponding module, and the tests compare their results.
"""
