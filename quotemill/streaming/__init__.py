"""Structured Streaming jobs that incrementally update stored results as data arrives.

Readings may arrive days late and must not be dropped, so no job sets a watermark. State that grows
over time is therefore stored in tables partitioned by day, and each micro-batch reads and writes
only the affected partitions.
"""
