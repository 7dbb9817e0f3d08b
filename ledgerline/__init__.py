"""ledgerline: card-transaction and consumer-credit data jobs on Apache Spark.

Modules:
    functions   column expressions shared by the jobs (JSON documents, bands, masks)
    sources     readers and writers for landed files, NDJSON feeds and staged Parquet
    operators   DataFrame -> DataFrame transformations (flatten, merge, quality, privacy, analytics)
    plans       whole jobs that read tables from a folder and return a result DataFrame
    streaming   Structured Streaming versions of the standing loads and consumers
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of the library travel to the executors by value, so it need not be
# installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
