"""Screen product reviews for fakes with Spark.

``functions`` holds column expressions, ``operators`` DataFrame transformations, ``models`` the
fitted classifiers, ``sources`` table and file I/O, and ``plans`` and ``streaming`` end-to-end jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
