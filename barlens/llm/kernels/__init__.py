"""Python kernels for the corpus operators, run on batches distributed by Spark.

These modules import nothing else from the package and are pickled by value, so the package does
not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
