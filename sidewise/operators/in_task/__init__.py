"""NumPy steps that run inside tasks, each on one group or block whose size has been checked.

These modules import nothing from the rest of the library and travel to executors with the task, so
executors need NumPy and PyArrow but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
