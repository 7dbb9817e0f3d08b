"""Session settings and shared working folders.

Every job pins the session time zone to UTC, because the card and credit
timestamps are UTC instants and day bands must not move with the client.
Jobs that write intermediate tables, stream checkpoints or staged files put
them under the folder the cluster names in ``spark.checkpoint.dir``: that
folder is shared by all executors and survives the loss of any of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Bytes handed to Python at once. A row may be a whole file or a long text,
#: and a worker holds several copies of its batch, so batches are far smaller
#: than Spark's default of 64 MB.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session has none: a machine-local fallback would be lost
    with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerline/{label}-{uuid.uuid4().hex[:12]}"
