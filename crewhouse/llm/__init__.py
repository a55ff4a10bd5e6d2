"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its operators read `doc_id` and `text` from a documents table and
ignore all other columns, regardless of name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value to ship its code with each task, so executors only need its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
