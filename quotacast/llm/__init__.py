"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to a
directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so executors need the third-party dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
