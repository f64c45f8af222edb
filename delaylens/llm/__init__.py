"""Text corpus preprocessing for language model training.

Operators take DataFrames with ``doc_id`` and ``text``; :mod:`delaylens.llm.jobs` applies them to a
data directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
