"""Ready-to-run queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains the tables of ``tillhouse.schemas.DATASET`` as ``<name>.parquet`` and is never
modified. For a single report, an analysis, a model or a slice it may also be a warehouse root.
Queries that write data use a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with the equivalent DuckDB SQL. The tests compare
their results.
"""
