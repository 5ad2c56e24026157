"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that also write files accept an ``output_dir``. If it is omitted, they write to a new directory under the
cluster's shared checkpoint directory.
"""
