"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this subpackage. Its functions are pickled by value and shipped
with the tasks, so executors need NumPy, PyArrow, xxhash and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
