"""Preparation of training text: quality, duplicates, leaks, secrets, licences, tokens.

Each module holds one operator with a general interface; ``jobs`` applies them to
the stored tables.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the functions of this package, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
