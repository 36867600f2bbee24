"""Operators that prepare text corpora for language-model training.

The functions that run on executors are pickled by value, so a cluster needs numpy and pandas
on its workers but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
