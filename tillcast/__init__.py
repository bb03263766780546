"""Demand forecasting for restaurant chains on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and writers,
``plans`` the batch jobs that combine them, and ``streaming`` the jobs that update tables incrementally.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
