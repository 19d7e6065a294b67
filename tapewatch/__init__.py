"""Liquidity and contagion monitoring for exchange trades, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy functions used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
