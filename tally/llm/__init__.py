"""Operators that prepare text for training language models.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and a job
that takes a folder of tables. Nothing else in the library imports this package.

The functions that run in Python workers are shipped with the jobs that use them, so executors
need the third-party packages (numpy, pyarrow, regex, xxhash) but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
