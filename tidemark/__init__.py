"""tidemark: keyed event-stream analytics on Spark DataFrames.

Windows (time, session and count), running aggregates and their changelogs,
watermarks and late-event handling, stateful alerts, stream routing and
merging, word counts, and file, database and topic pipelines.  Every operator
is a function from DataFrames to a DataFrame built from Spark's public
DataFrame, SQL and Structured Streaming APIs.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions and stateful processors of this package run inside Spark's
# Python workers.  Pickling them by value ships their code with each task, so
# the workers need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
