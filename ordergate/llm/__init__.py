"""Operators that turn pages, documents and conversations into language-model training data.

Nothing else in the library imports this package. Its code is pickled by value and shipped with
the tasks, so executors need NumPy, PyArrow, xxhash and regex installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
