"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

This package depends only on the library's shared helpers, and no other package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
