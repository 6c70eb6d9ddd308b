"""Spark jobs for link-sharing and voting data: reports, data loads, word embeddings and score models."""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
