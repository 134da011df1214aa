"""From raw tables to evaluated models on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
