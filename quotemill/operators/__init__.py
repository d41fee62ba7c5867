"""Skew-tolerant DataFrame transformations that scale even when one key holds a third of all rows."""
