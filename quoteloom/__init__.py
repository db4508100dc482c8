"""Spark jobs that turn digital-asset market feeds into a star schema and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with the task
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
