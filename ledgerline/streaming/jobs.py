"""Standing loads and change consumers on Structured Streaming.

Progress lives in each query's checkpoint folder, so a stopped job resumes
where it left off and a rerun with no new input adds nothing. Outputs are
written by the exactly-once file sink, or by ``foreachBatch`` into a folder
named after the batch id and overwritten whole, so that a replayed batch
replaces its own earlier attempt. The curated-table upsert rewrites only the
id buckets a batch touches and commits in a replay-safe order
(:func:`upsert_changes_stream`). No watermark is set anywhere: a late row is
processed like any other.
"""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators import cards, merge
from ledgerline.operators.activity import mean_whole_units
from ledgerline.operators.credit import lenient_transit
from ledgerline.operators.quality import bad_card, invalid_amount, invalid_currency
from ledgerline.schemas import CARD_LANDED, CARD_RAW, CARD_TXN_COLUMNS
from ledgerline.schemas import CARD_TXN as CARD_TXN_SCHEMA
from ledgerline.sources.card_files import LOADED, REJECTED, landed_elements, relative_name
from ledgerline.sources.staging import hadoop_path, list_children, path_exists
from ledgerline.sources.tables import spread

BATCH = "batch"

#: Files count as new however old they are: late ones carry old times. Spark
#: would skip those more than a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of a folder, or a single Parquet file, in arrival order."""
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not path_exists(spark, path.rstrip("/") + "/_SUCCESS") and _is_file(spark, path):
        # The file source watches folders: a single file is streamed through a
        # one-file glob, with its folder as the base path.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a folder written per batch (``batch=<id>`` parts), without the batch column."""
    if not any(c.startswith(f"{BATCH}=") for c in list_children(spark, folder)):
        return None
    df = spark.read.parquet(folder)
    return df.drop(BATCH)


# Card file landing.


def land_card_files_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load new JSON-array files under ``landing_dir`` into the raw table, each file once.

    Runs until the files present at start are loaded (``availableNow``); run it
    again, or on a schedule, to pick up later files. Every batch gets its own
    load time and is written once to ``out_dir/batch=<id>``, partitioned by
    outcome; :func:`landed_documents` and :func:`landing_rejects` read it.
    """
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(landing_dir).select(
        relative_name(F.col("_metadata.file_path"), landing_dir).alias("file_name"), F.col("value").alias("body")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        now = datetime.now(timezone.utc)
        elements = landed_elements(spread(batch), F.lit(now).cast("timestamp"))
        elements.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/{BATCH}={batch_id}")

    return _run(
        files.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def _landed(spark: SparkSession, out_dir: str, outcome: str, cols: list[str]) -> DataFrame | None:
    df = read_batches(spark, out_dir)
    if df is None or "outcome" not in df.columns:
        return None
    return df.filter(F.col("outcome") == outcome).select(*cols)


def landed_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Documents loaded by :func:`land_card_files_stream`: source_file, pos, raw, ingested_at."""
    df = _landed(spark, out_dir, LOADED, ["source_file", "pos", "raw", "ingested_at"])
    return df if df is not None else spark.createDataFrame([], CARD_LANDED)


def landing_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files and elements rejected by :func:`land_card_files_stream`, with their reason."""
    df = _landed(spark, out_dir, REJECTED, ["source_file", "pos", "reason", "ingested_at"])
    return df if df is not None else spark.createDataFrame(
        [], "source_file string, pos bigint, reason string, ingested_at timestamp"
    )


# Change consumers over the raw card table.


def curated_rows(flat: DataFrame, loaded_at) -> DataFrame:
    """Flat rows shaped as curated rows with the given load time."""
    return flat.select(*[c for c in CARD_TXN_COLUMNS if c != "loaded_at"], loaded_at.alias("loaded_at"))


INSERT_ACTION = "INSERT"


def change_feed(spark: SparkSession, raw_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw table as a change feed: every valid row flattened, existing rows first, tagged INSERT.

    The raw table is only ever appended to, so every change is an insert.
    """
    raw = read_stream(spark, raw_path, CARD_RAW, max_files_per_trigger)
    return cards.flatten(raw).withColumn("change_action", F.lit(INSERT_ACTION))


def capture_changes_stream(
    spark: SparkSession, raw_path: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write the change feed to ``out_dir`` with the exactly-once file sink."""
    return _run(
        change_feed(spark, raw_path, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def append_changes_stream(
    spark: SparkSession, raw_path: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append every valid raw row, flattened, to ``out_dir``; existing rows included, no dedup.

    The file sink commits each batch's files in its own log, so a restart
    appends nothing twice.
    """
    feed = change_feed(spark, raw_path, max_files_per_trigger)
    rows = curated_rows(feed.filter(F.col("change_action") == INSERT_ACTION), F.current_timestamp())
    return _run(
        rows.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


BUCKET = "bucket"
#: The raw file that a row of the stream is from.
RAW_FILE = "_raw_file"

_TXN_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CARD_TXN_SCHEMA.fields)
# The stored curated rows: table columns, merge state and the id bucket.
_KEYED_DDL = f"{_TXN_DDL}, {merge.WIN_KEY} {merge.WIN_TYPE}, {merge.FIRST} {merge.FIRST_TYPE}, {BUCKET} bigint"


def id_bucket(buckets: int) -> F.Column:
    """Hash bucket of the transaction id; rows of one id always share a bucket."""
    return F.pmod(F.xxhash64(F.col("transaction_id")), F.lit(buckets))


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def bootstrap_curated(spark: SparkSession, initial: DataFrame, table_dir: str, buckets: int) -> None:
    """Lay out the starting curated table: keyed rows by id bucket, NULL-id rows apart.

    Skipped when the layout is already complete, so a restarted job keeps the
    table its earlier batches built.
    """
    keyed_dir, nulls_dir = f"{table_dir}/keyed", f"{table_dir}/nulls/stream=initial/{BATCH}=-1"
    if not _complete(spark, nulls_dir):
        initial.filter(F.col("transaction_id").isNull()).select(*CARD_TXN_COLUMNS).write.mode("overwrite").parquet(nulls_dir)
    if not _complete(spark, keyed_dir):
        (
            initial.filter(F.col("transaction_id").isNotNull())
            .select(*CARD_TXN_COLUMNS)
            .withColumn(BUCKET, id_bucket(buckets))
            .hint("rebalance", BUCKET)
            .write.mode("overwrite")
            .partitionBy(BUCKET)
            .parquet(keyed_dir)
        )


def upsert_changes_stream(
    spark: SparkSession,
    raw_path: str,
    initial: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge each batch of new raw rows into the curated table by transaction id.

    The table is stored by hash bucket of the id, so a batch rewrites only the
    buckets its ids fall in (Spark's dynamic partition overwrite); a batch of
    a few ids touches a few buckets, whatever the table's size. The table keeps
    the merge's winner keys, so the result does not depend on where batches
    are cut. Each batch commits in an order that makes a replay safe:

    1. its NULL-id rows go to ``nulls``, in a folder for each raw file they are
       from. Raw files never change, so a file that is read again, after a crash
       or with a new checkpoint, replaces its own rows and no others;
    2. the merged touched buckets go to a stage folder of this stream and batch;
    3. the staged buckets replace their live copies.

    A replayed batch whose stage is complete skips straight to step 3, which
    also restores a bucket left missing by a crash inside step 3. Stages of
    committed batches are removed by the run that wrote them.
    """
    bootstrap_curated(spark, initial, table_dir, buckets)
    raw = read_stream(spark, raw_path, CARD_RAW, max_files_per_trigger)
    raw = raw.select("*", F.col("_metadata.file_path").alias(RAW_FILE))
    # Stages belong to one stream: a new checkpoint on the same table never
    # mistakes another stream's stage for its own.
    stream_key = hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:16]
    written: list[int] = []

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, batch, batch_id, table_dir, stream_key, buckets, written, stage_key())

    def stage_key() -> str:
        """The id that Spark keeps in the checkpoint: a reset checkpoint never finds an old stage."""
        return json.loads(spark.read.text(f"{checkpoint_dir}/metadata").first()[0])["id"]

    query = _run(
        raw.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    for batch_id in written:
        fs, stage = hadoop_path(spark, f"{table_dir}/_stage/{stage_key()}-{batch_id}")
        fs.delete(stage, True)
    return query


def upsert_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    stream_key: str,
    buckets: int,
    written: list[int],
    stage_key: str | None = None,
) -> None:
    """Apply one batch of raw rows to the bucketed curated table (see :func:`upsert_changes_stream`).

    ``written`` lists the batches this run has staged; their stages are
    removed once a later batch runs, which means Spark has committed them.
    """
    keyed_dir = f"{table_dir}/keyed"

    def stage_of(b: int) -> str:
        return f"{table_dir}/_stage/{stage_key or stream_key}-{b}"

    stage = stage_of(batch_id)
    if not _complete(spark, stage):
        now = datetime.now(timezone.utc)
        # Without the names of its files, a batch stands for one.
        origin = F.col(RAW_FILE) if RAW_FILE in batch.columns else F.lit(stage)
        flat = cards.flatten(spread(batch.withColumn(RAW_FILE, origin)), keep=(RAW_FILE,)).persist()
        try:
            nulls = flat.filter(F.col("transaction_id").isNull())
            (
                nulls.withColumns({"loaded_at": F.lit(now).cast("timestamp"), "stream": F.sha1(RAW_FILE), BATCH: F.lit(0)})
                .select(*CARD_TXN_COLUMNS, "stream", BATCH)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("stream", BATCH)
                .parquet(f"{table_dir}/nulls")
            )
            keyed = flat.filter(F.col("transaction_id").isNotNull())
            touched = [r[0] for r in keyed.select(id_bucket(buckets).alias(BUCKET)).distinct().collect()]
            live = spark.read.schema(_KEYED_DDL).parquet(keyed_dir).filter(F.col(BUCKET).isin(touched)).drop(BUCKET)
            merged = merge.upsert(live, keyed, now, insert_source="earliest", keep_state=True)
            # Rebalanced by bucket: a few files per bucket rather than one per task
            # and bucket, and a bucket holding a hot id is split over several tasks.
            merged.withColumn(BUCKET, id_bucket(buckets)).hint("rebalance", BUCKET).write.mode(
                "overwrite"
            ).partitionBy(BUCKET).parquet(stage)
        finally:
            flat.unpersist()
    if any(c.startswith(f"{BUCKET}=") for c in list_children(spark, stage)):
        (
            spark.read.schema(_KEYED_DDL).parquet(stage)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(keyed_dir)
        )
    for old in [b for b in written if b < batch_id]:
        fs, p = hadoop_path(spark, stage_of(old))
        fs.delete(p, True)
        written.remove(old)
    if batch_id not in written:
        written.append(batch_id)


def curated_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The curated table kept by :func:`upsert_changes_stream`, without its merge state."""
    keyed = spark.read.schema(_KEYED_DDL).parquet(f"{table_dir}/keyed").select(*CARD_TXN_COLUMNS)
    nulls = (
        spark.read.schema(f"{_TXN_DDL}, stream string, {BATCH} bigint")
        .parquet(f"{table_dir}/nulls")
        .select(*CARD_TXN_COLUMNS)
    )
    return keyed.unionByName(nulls)


# Running aggregates over the raw card stream.


def _snapshot_stream(agg: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    return _run(
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def approval_summary_stream(
    spark: SparkSession, raw_path: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep count and mean amount per approval flag current; state is checkpointed."""
    flat = cards.flatten(read_stream(spark, raw_path, CARD_RAW, max_files_per_trigger))
    agg = flat.groupBy("approved").agg(
        F.count(F.lit(1)).alias("cnt"), mean_whole_units("amount").alias("avg_amount")
    )
    return _snapshot_stream(agg, out_dir, checkpoint_dir)


def dq_counters_stream(
    spark: SparkSession, raw_path: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Keep row, missing-id, invalid-amount, invalid-currency and bad-card counts current."""
    flat = cards.flatten(read_stream(spark, raw_path, CARD_RAW, max_files_per_trigger))
    agg = flat.agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("transaction_id").isNull(), 1)).alias("missing_tx_id"),
        F.count(F.when(invalid_amount(F.col("amount")), 1)).alias("invalid_amounts"),
        F.count(F.when(invalid_currency(F.col("currency")), 1)).alias("invalid_currency"),
        F.count(F.when(bad_card(F.col("card_number")), 1)).alias("bad_cards"),
    )
    return _snapshot_stream(agg, out_dir, checkpoint_dir)


# Credit: standing load of staged Parquet batches.


def autoload_credit_stream(
    spark: SparkSession,
    staged_path: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    keep: tuple[str, ...] = ("batch_file",),
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load each newly staged credit batch once into the all-nullable credit table.

    Columns match the staged files by exact (case-sensitive) name; values that
    do not convert become NULL.
    """
    previous = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        staged = read_stream(spark, staged_path, schema, max_files_per_trigger)
        rows = lenient_transit(staged, keep=keep)
        query = (
            rows.writeStream.format("parquet")
            .option("path", table_dir)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    return _run(query)


# A consumer that records which raw loads it has read.


class ChangeConsumer:
    """Tracks the raw loads (source_file, ingested_at) a consumer has read.

    Looking at pending rows does not consume them; :meth:`consume` returns the
    pending rows and records their loads. The list of loads grows with the
    number of loads, not rows, and is joined without being collected.
    """

    def __init__(self, spark: SparkSession, progress_dir: str):
        self.spark = spark
        self.progress_dir = progress_dir

    def _consumed(self) -> DataFrame:
        if not list_children(self.spark, self.progress_dir):
            return self.spark.createDataFrame([], "source_file string, ingested_at timestamp")
        return self.spark.read.parquet(self.progress_dir)

    def pending(self, raw: DataFrame) -> DataFrame:
        """Valid raw rows of loads not yet read, repeats included."""
        unread = raw.join(self._consumed(), ["source_file", "ingested_at"], "left_anti")
        return cards.valid_documents(unread).drop("_doc", "_reason")

    def pending_summary(self, raw: DataFrame) -> DataFrame:
        """One row: pending_rows and has_data."""
        return self.pending(raw).agg(F.count(F.lit(1)).alias("pending_rows")).select(
            "pending_rows", (F.col("pending_rows") > 0).alias("has_data")
        )

    def mark_read(self, loads: DataFrame) -> None:
        """Record loads (source_file, ingested_at) as read."""
        loads.select("source_file", "ingested_at").distinct().write.mode("append").parquet(self.progress_dir)

    def consume(self, raw: DataFrame) -> DataFrame:
        """Read the pending rows: record their loads and return the rows as they were."""
        rows = self.pending(raw)
        snapshot_dir = f"{self.progress_dir}_read/{len(list_children(self.spark, self.progress_dir + '_read'))}"
        rows.write.mode("errorifexists").parquet(snapshot_dir)
        taken = self.spark.read.parquet(snapshot_dir)
        self.mark_read(taken)
        return taken
