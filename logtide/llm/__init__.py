"""Operators that prepare training data from a document corpus: filtering, deduplication, scanning and tokenization.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is treated as
empty, extra columns are ignored regardless of name, and an empty corpus produces an empty result. When text is
decoded, invalid UTF-8 bytes are treated as U+FFFD.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with the tasks and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
