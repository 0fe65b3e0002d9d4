"""Operators that prepare text corpora for training language models.

Functions that run inside tasks are pickled with their code, so workers need
not be able to import this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
