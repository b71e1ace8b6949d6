"""Batch jobs. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables or models also accept an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.
"""
