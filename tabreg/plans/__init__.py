"""Batch jobs on the housing tables.

Every job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also
take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Most modules have
a matching `_sql` module with DuckDB reference queries that the tests compare results against.
"""
