"""Text preprocessing for language model training: filter, deduplicate, scan, format and pack.

Operators take DataFrames and the names of the columns to process. They return either the id column
plus their result columns, or only the input columns, so results never collide with an input
column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
