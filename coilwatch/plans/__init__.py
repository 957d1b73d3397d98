"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs write their tables under ``output_dir``, which defaults to a new directory inside
``spark.checkpoint.dir``. The ``sql`` directory has plain SQL equivalents of most jobs.
"""
