"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value with
each task, so executors need NumPy, PyArrow, zstandard and tokenizers but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
