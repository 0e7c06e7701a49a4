"""Operators for preparing language-model training data.

Each module holds one operator with a general interface on DataFrames.
``jobs`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
