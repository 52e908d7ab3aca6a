"""Operators that prepare text, web and vector data for training language models.

Functions that run inside Spark tasks are shipped by value, so executors need the
installed third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
