"""Executor-side code that processes the bounded set of rows each Spark task receives as Arrow data.

This code is pickled by value and shipped with each task, so executors do not need the package
installed. It must therefore not import anything else from the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
