"""Python routines that run inside Spark tasks.

Each processes input that Spark has already bounded in size: one archive, time series or batch of
sums. They are pickled by value with the task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
