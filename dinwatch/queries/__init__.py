"""Predefined queries, each taking a SparkSession and the directory of the network's tables.

Where a result can be expressed in plain SQL, a constant next to the query holds the equivalent
DuckDB SQL, over views named after the tables. The tests use it as the reference implementation.
"""
