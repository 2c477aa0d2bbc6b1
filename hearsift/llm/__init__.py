"""Prepare a text corpus for language model training: scan, filter, deduplicate, encode, pack.

Per-document operators are column functions, so they work on any DataFrame without column name
collisions. Cross-document operators take and return DataFrames.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
