"""Operators that turn a crawled corpus into training data: filtering, de-duplication, scans and packing.

Functions of this package that run inside tasks are sent with the tasks, so that
executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
