"""Operators that turn a large document corpus into training data for language models.

They cover filtering (``quality``, ``toxicity``, ``url_filter``, ``licenses``), deduplication and
test set removal (``jaccard``, ``decontamination``), statistics and search (``token_counts``,
``top_k``) and output layout (``packing``, ``sharding``). ``jobs`` applies each operator to a
directory of tables.

Spark handles partitioning and shuffling; within a task, texts are processed in blocks with
Arrow and numpy. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
