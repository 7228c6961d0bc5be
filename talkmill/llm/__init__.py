"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Those
that add columns overwrite any input column of the same name and pass all other columns through
unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
