"""Collect, store, audit and analyse market price bars with Spark."""

import sys

from pyspark import cloudpickle

# Pickle helpers used in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
