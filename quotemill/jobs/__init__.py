"""Batch jobs that write data: ingestion, publishing and table maintenance.

Each module defines a job that takes its inputs and paths as arguments, plus a `(spark, data_dir)`
wrapper that runs it on the stored tables in scratch space and reads the result back.
"""
