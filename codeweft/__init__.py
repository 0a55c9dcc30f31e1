"""Build, maintain and audit code property graphs of Python sources on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run in Python workers by value, so that this package
# does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
