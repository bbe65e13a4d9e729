"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with `doc_id` and `text`. Nothing else in the library depends on
this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
