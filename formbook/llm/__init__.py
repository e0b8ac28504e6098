"""Text corpus preparation for language-model training. Nothing else in Formbook depends on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with each task and executors don't need Formbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
