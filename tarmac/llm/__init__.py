"""Text corpus preprocessing for language model training.

Every operator takes and returns DataFrames, and documents how it handles nulls, empty texts, ties
and duplicate rows. All operators share three guarantees: texts are never truncated, empty input
gives empty output, and an output column overwrites any input column of the same name, while other
input columns never interfere with processing.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
