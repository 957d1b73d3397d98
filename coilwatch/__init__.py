"""End-of-day breakout screening for stock markets, implemented as Spark jobs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python UDFs by value so they are serialized with each task and executors do not
# need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
