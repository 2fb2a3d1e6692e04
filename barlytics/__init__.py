"""Exploratory analysis, feature engineering and regression on daily price bars, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers with the tasks that call them, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
