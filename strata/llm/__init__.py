"""Operators that prepare a text corpus for training language models.

Each takes and returns DataFrames. Unless documented otherwise, an operator returns one row per
input row, including duplicates, and an empty DataFrame for empty input. Other columns pass through
regardless of their names, except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
