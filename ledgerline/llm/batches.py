"""Shared plumbing of the text operators: Arrow batches, written tables, words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import ledgerline
from ledgerline.session import new_workspace, prepare

#: The library's functions travel to the executors with each task, so it need
#: not be installed there.
cloudpickle.register_pickle_by_value(ledgerline)

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows handed to Python at once. Texts may be megabytes long, so batches are
#: far smaller than Spark's default of 10,000 rows.
BATCH_ROWS = 256


def session_of(frame: DataFrame) -> SparkSession:
    """The frame's session, with small Arrow batches and adaptive execution on."""
    spark = prepare(frame.sparkSession)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def texts_of(docs: DataFrame, *columns: str, text: str = "text") -> DataFrame:
    """The named columns and the text, a NULL text as the empty one."""
    return docs.select(*columns, F.coalesce(F.col(text), F.lit("")).alias(text))


def map_batches(
    frame: DataFrame, start: Callable[[], Callable[[pa.RecordBatch], dict[str, list]]], schema: str
) -> DataFrame:
    """Apply a function to every Arrow batch.

    ``start`` runs once per task and returns the function, so models and
    caches are built once; the function returns the columns of ``schema``.
    """
    session_of(frame)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return frame.mapInArrow(run, schema)


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write the frame to the shared work folder and return it as read back.

    Later steps then start from files that outlive any executor, and their
    size is known to the planner before it chooses a join.
    """
    path = new_workspace(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
