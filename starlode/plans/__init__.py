"""Batch jobs that run on a data directory.

Every job takes a SparkSession and the data directory and returns its main result as a DataFrame. Jobs with
additional outputs also accept ``output_dir`` and write their files there, defaulting to a new temporary
directory. Auxiliary tables and reports are computed only when ``output_dir`` is set.
"""
