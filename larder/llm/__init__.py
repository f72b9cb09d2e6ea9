"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, each operator reads the ``doc_id`` and ``text`` columns, treats null text
as an empty string, and returns one row per input row, including duplicates. Added columns overwrite
input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
