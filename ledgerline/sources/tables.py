"""Table access by folder.

A table is a Parquet dataset named ``<name>.parquet`` inside a data folder,
or a folder of Parquet parts written by these jobs. Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer tasks than it has cores.

    Parquet splits by row group, so a small table written as one row group is
    read by one task. For jobs whose per-row work is heavy (JSON parsing) a
    round-robin repartition to the default parallelism is then cheaper than
    running single-threaded. A large table already yields more splits than
    cores and is returned unchanged, with no shuffle added.
    """
    target = parallelism or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """:func:`read_table`, then :func:`spread`."""
    return spread(read_table(spark, data_dir, name))
