"""Text corpus preprocessing for language-model training.

The operators take DataFrames and read only their documented columns, so extra input columns never
collide with intermediate ones. `queries` applies each operator to a data directory.
"""

import sys

from pyspark import cloudpickle

from milepost import arguments

# Pickle these modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arguments)
