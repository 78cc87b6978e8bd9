"""Executor-side kernels for the corpus operators. Each processes one Arrow batch, tile or byte range at a time.

This package is pickled by value with the tasks, so the library does not need to be installed on executors. Its modules
must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
