"""Batch jobs.

Most jobs take a SparkSession and ``data_dir``, the input table directory, and return their result. Jobs that also
write files accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module ends with independent DuckDB reference queries, which the tests use to validate job output.
"""
