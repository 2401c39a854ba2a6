"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames and parameters in,
DataFrame out) and one function of ``(spark, folder)`` that applies it to a stored corpus.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with their code, so only the driver needs this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
