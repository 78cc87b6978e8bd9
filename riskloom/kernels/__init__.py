"""The NumPy arithmetic that runs inside tasks, on one Arrow batch or one bounded tile at a time.

This package is pickled along with the tasks, so executors need NumPy and PyArrow but no copy of the library. Its
modules must therefore import nothing from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
