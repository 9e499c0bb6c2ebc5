"""Prepare text for training language models: filter, deduplicate, tokenize and shard it.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Spark handles
partitioning, joins and aggregations, while tasks process Arrow batches with NumPy.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
