"""Text preparation for LLM training: extraction, scoring, deduplication, mixing and packing.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
