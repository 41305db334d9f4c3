"""Spark jobs that test whether news about AI and jobs is supported by labor market data."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle the few helpers that run on Python workers by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
