"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a job direct its output to the session's scratch directory. The `*_sql` modules
provide equivalent DuckDB SQL to verify the results independently.
"""
