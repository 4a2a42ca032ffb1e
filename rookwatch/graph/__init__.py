"""Graph algorithms for the opponent network. Each iteration is a join and an aggregation."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
