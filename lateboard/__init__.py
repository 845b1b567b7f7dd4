"""Flight punctuality analytics on Spark: reports, models and alerts built from raw flight records."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run on executors are serialized with the task,
# and this package does not need to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
