"""Sequential algorithms that run within a single task, on inputs whose size has already been checked in Spark."""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so that executors need only NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
