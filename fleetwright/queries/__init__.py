"""One ``query(spark, data_dir)`` entry point per analysis, over a directory of landed tables.

Queries that run a job write to a new scratch directory and return the job's output. Each module
has a ``*_sql`` counterpart that computes the same results in DuckDB SQL as an independent check.
"""
