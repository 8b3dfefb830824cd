"""Batch jobs. Each takes a Spark session and the input table directory, and returns its result.

Jobs that also write files take an ``output_dir``. A run publishes all its files together as the next
``version=NNNNNN`` there; without ``output_dir`` they go to a new directory under ``spark.checkpoint.dir``.
Each ``*_sql`` module is an independent DuckDB SQL reference implementation of the matching module's jobs.
"""
