"""Array kernels for ``mapInArrow`` and ``applyInArrow``, the only Python code that runs on executors.

Spark partitions, sizes and shuffles the rows; a kernel processes one bounded chunk or bucket at a time.
The package is pickled by value, so executors need NumPy and PyArrow but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
