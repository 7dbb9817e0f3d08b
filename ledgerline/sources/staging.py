"""Staged Parquet batches and file housekeeping.

Batches are written with ``maxRecordsPerFile`` so no file holds more than the
batch size (the cap applies per writing task; the remainder of each task is
its own smaller file). Files are Snappy-compressed with dictionary encoding
off, the layout bulk loaders hand over.

A :class:`StagingArea` remembers the files it wrote; :meth:`StagingArea.purge`
removes only those, and only after the caller's load has succeeded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of ``path`` through the session's Hadoop configuration.

    Works for any file system the cluster is configured for (HDFS, object
    stores, local files), which Python's own file functions do not.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class StagingArea:
    """Folders of staged batches written by this process, and their purge.

    Every :meth:`stage` call writes into a fresh folder, so purging a batch
    removes that folder whole: nothing is listed file by file, and nothing
    this area did not create can be removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders: list[str] = []

    def stage(self, df: DataFrame, max_rows: int = 10_000, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as Parquet files of at most ``max_rows`` rows; return the batch folder."""
        folder = f"{self.root}/batch-{uuid.uuid4().hex[:12]}"
        writer = (
            df.write.mode("errorifexists")
            .option("maxRecordsPerFile", max_rows)
            .option("compression", "snappy")
            .option("parquet.enable.dictionary", "false")
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._folders.append(folder)
        writer.parquet(folder)
        return folder

    @property
    def folders(self) -> list[str]:
        return list(self._folders)

    def purge(self, folder: str) -> bool:
        """Delete one batch folder written by this area; refuse any other path."""
        if folder not in self._folders:
            raise ValueError(f"refusing to purge {folder}: this staging area did not write it")
        fs, p = hadoop_path(self.spark, folder)
        removed = bool(fs.delete(p, True))
        self._folders.remove(folder)
        return removed
