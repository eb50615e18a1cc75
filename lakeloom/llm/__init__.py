"""Operators for preparing language-model training data.

Functions of this package that run inside Spark tasks are shipped by value, so
executors need the third-party libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
