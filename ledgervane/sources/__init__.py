"""Readers for input tables, landed files, and relational databases."""

import sys

from pyspark import cloudpickle

# Pickle the reader functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
