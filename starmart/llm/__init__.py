"""Operators that prepare text corpora for language-model training.

Functions that run inside Spark tasks are sent to the executors by value, so a
cluster needs numpy, pandas and pyarrow, but no installation of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
