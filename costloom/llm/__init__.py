"""Text preprocessing for language model training: filtering, deduplication, tokenization, packing.

Spark partitions, shuffles and joins the corpus. Each task receives text as size-bounded Arrow
batches and processes it as NumPy arrays. Nothing else in the library imports this package.

Unless documented otherwise, operators read only the `doc_id` and `text` columns of their input, so
other columns can't cause name collisions. Null text is treated as an empty string, text is never
truncated, and an empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
