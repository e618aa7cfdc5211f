"""Text corpus preprocessing for language model training.

The operators filter, deduplicate, mix, format, archive and tokenize documents. Spark partitions
and shuffles the data; within a task, NumPy and Arrow process a small slice of texts at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
