"""Corpus preparation for language-model training: filters, deduplication, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel by value, so workers need numpy and pyarrow only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
