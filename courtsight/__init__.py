"""Forecast player performance and playoff qualification from league records with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers used in tasks by value so executors don't need this package installed.
# Classes are serialized in full, along with everything their methods reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
