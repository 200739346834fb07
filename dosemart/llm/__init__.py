"""Corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this subpackage.
"""

from pyspark import cloudpickle

import dosemart

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(dosemart)
