"""Basket analysis and collaborative filtering as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
