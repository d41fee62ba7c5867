"""Fitted and recursive models, using MLlib where available and NumPy on the executors otherwise."""
