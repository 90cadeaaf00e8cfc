"""NumPy helpers that run inside Spark tasks, on one Arrow batch or one small matrix at a time.

They are pickled by value, so executors don't need `tabreg` installed.
For the same reason, they must not import `tabreg` modules outside this subpackage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
