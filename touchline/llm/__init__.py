"""Operators that turn web pages and documents into training data for language models.

All operators take DataFrames and handle edge cases the same way. Null text is treated as an empty
string. Each input row produces one output row, even if its id is null or duplicated, and empty
input produces empty output. Reports read only the columns they name; the ``drop_*`` filters pass
all columns through unchanged, regardless of their names. Text is never truncated, so a task's
memory usage scales with its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
