"""Operators that prepare text corpora for training language models.

Each takes a DataFrame with an integer ``doc_id`` column and a ``text`` column, and ignores columns it does not use.
Null text is treated as empty. IDs may be null or duplicated; each row is treated as a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
