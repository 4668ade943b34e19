"""Music catalogue analytics and content-based recommendation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its numeric helpers are serialized with the tasks that use them.
# Executors then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
