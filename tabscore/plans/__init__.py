"""Predefined queries over a directory of census tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files also
accept ``output``, which defaults to a new directory under the cluster's shared directory. The
``*_sql`` modules provide DuckDB SQL reference implementations that the tests compare against.
"""
