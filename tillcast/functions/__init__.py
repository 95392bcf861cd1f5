"""Spark SQL expression builders.

Each builder takes column names or SQL expressions as strings and returns a SQL string, so the results can be nested
freely, including inside higher-order functions, and run entirely in the JVM.
"""
