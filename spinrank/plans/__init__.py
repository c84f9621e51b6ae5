"""Batch jobs.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the exact (non-approximate) jobs of
its sibling module in plain DuckDB SQL, as a reference for the tests.
"""
