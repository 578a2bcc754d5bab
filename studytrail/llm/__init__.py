"""Text preprocessing for language model training: cleaning, filtering, scoring and encoding.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, each operator

- returns one row per input row, even for null or duplicate ids,
- treats null text as empty, replaces invalid UTF-8 with U+FFFD, and never truncates its input,
- ignores extra columns or passes them through unchanged, regardless of their names, and
- returns an empty result with the usual schema for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
