"""Operators for preparing language-model training data.

Text kernels run as numpy code inside Spark tasks. They are shipped with the
task, so the package need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
