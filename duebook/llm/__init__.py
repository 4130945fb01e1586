"""Operators that turn a raw text corpus into training data for language models.

The subpackage is optional: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
