"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text`` and returns the same rows with
result columns added. Other columns pass through unless a result column of the same name overwrites them. Null text is
treated as empty, and an empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so tasks can run on executors that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
