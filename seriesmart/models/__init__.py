"""Statistical models. Spark groups and shuffles the series; NumPy does the linear algebra within each task."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value, so executors need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
