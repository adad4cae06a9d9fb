"""Operators for preparing language-model training data.

Each module holds one operator on DataFrames and the job that applies it to the stored
tables. Functions that run in Python on executors travel by value, so executors need the
third-party libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
