"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. See ``README.md`` in this directory for usage.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
