"""Text corpus preprocessing for language model training: counting, filtering, deduplication, scoring and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Each operator either returns a new table or
filters its input. In both cases, additional input columns may have any name and are never overwritten.

Spark handles partitioning, shuffling and aggregation. Within a task, NumPy and Arrow process batches of bounded
byte size; a document that exceeds the limit is processed on its own.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
