"""Operators that turn a large text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, null text is treated as
empty, null ids are passed through, each duplicate row produces its own result, and empty input yields empty output.
Extra columns do not affect an operator, but are overwritten if they share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
