"""Operators that prepare text for training language models: filtering, deduplication, formatting and packing.

Unless documented otherwise, operators expect an integer ``doc_id`` and a string ``text`` column. Operators that *add*
columns preserve all rows and all other columns, and overwrite any input column with the same name as an added one.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
