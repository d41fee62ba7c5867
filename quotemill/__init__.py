"""Ingestion, maintenance and analysis of an exchange's ticker snapshots on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run on executors are serialized with their tasks.
# Executors need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
