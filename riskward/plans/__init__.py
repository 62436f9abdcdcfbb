"""Batch jobs.

Every job takes a SparkSession and the directory containing the input tables, and returns its main result. Jobs that
write output also take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
