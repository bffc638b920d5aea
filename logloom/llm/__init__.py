"""Prepare text corpora for language model training: extract, filter, deduplicate, score, redact and pack.

Task code is pickled by value and shipped with each job, so this package need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
