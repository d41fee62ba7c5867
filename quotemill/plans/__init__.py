"""Reports over the stored tables, defined as DataFrame transformations.

Each report is a function that takes DataFrames, paired with a `(spark, data_dir)` entry point that
runs it on the tables in a directory.
"""
