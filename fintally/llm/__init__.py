"""Operators for preparing language-model training data.

Functions that run on executors are pickled by value, so workers need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
