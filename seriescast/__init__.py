"""Analyse, model and forecast daily price series at scale with Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, and ``operators`` provides DataFrame
transformations. ``plans`` composes them into batch jobs and ``streaming`` into streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package's functions by value, so executors need numpy, pandas and pyarrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
