"""Preparing text for language-model training: filtering, deduplication,
tokenising, packing and sharding of document tables, and threading of messages.

Every operator takes and returns DataFrames whose columns the caller names; the
functions in ``podium.llm.queries`` apply them to whole stored tables.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run in tasks are sent with the job, so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
