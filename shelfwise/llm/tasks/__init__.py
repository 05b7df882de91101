"""NumPy kernels that process the bounded set of rows in a single Spark task.

This code is pickled by value and shipped with each task, so executors do not need the package
installed. It must therefore not import anything from the package outside this directory.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
