"""Jobs and reports as functions that take a SparkSession and a directory of input tables.

Queries that write data create a new lake in the cluster's shared directory and return the data
read back from it. ``sql`` contains the equivalent DuckDB queries used by the tests.
"""
