"""Regularized gradient boosting on Spark, training all walk-forward folds and ensemble members together.

``bins`` quantizes the games into blocks with one byte per feature, ``passes`` aggregates their gradients by model and
node, ``sketches`` identifies which of those aggregates are needed, ``splits`` and ``trees`` build trees from them,
``training`` runs the boosting rounds, and ``progress`` checkpoints them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's array code by value with each task, so executors don't need Formbook installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
