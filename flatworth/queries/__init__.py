"""Entry points that run each job with its default settings. Each takes ``(spark, data_dir)`` and returns the result.

``data_dir`` contains the input datasets and is read-only. Job output is written to a new directory under
``spark.checkpoint.dir``. A ``NAME_SQL`` constant next to a query ``name`` holds the equivalent DuckDB SQL.
"""
