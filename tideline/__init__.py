"""tideline: event analytics on Spark DataFrames, for tables and streams.

Every operator is a plain function from DataFrame to DataFrame (usable with
``df.transform``).  Keys, order, clock, time unit and delays are explicit
arguments, because Spark rows carry no implicit arrival order.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions and classes of this package that run inside Python tasks (per-partition
# functions, keyed state processors, partition writers) travel by value, so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
