"""Batch jobs.

Every job takes a SparkSession and the input table directory and returns a DataFrame. Jobs that publish tables also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module is a plain DuckDB
SQL reference implementation of its sibling module, which the tests use to verify the Spark results.
"""
