"""Text preparation for language-model training: search, deduplication, filtering, archives and packing.

Nothing else in the library imports this package. Its task-side helpers are pickled by value, so
executors need the dependencies of the ``llm`` extra but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
