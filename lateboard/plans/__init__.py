"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take ``out_dir``. If it is omitted, they write to a new directory under the
cluster's shared directory; if it is set, a rerun overwrites the previous output.
"""
