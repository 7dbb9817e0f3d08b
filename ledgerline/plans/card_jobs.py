"""Card jobs: each reads the raw and curated card tables from a data folder.

Jobs that only report return a lazy DataFrame. Jobs that change a table write
the new rows or the new version into a fresh workspace under the cluster's
checkpoint folder and return what they wrote, read back from storage, so the
result no longer depends on the lineage that produced it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import activity, cards, merge, privacy, quality
from ledgerline.operators.erasure import erasure_report, mark_documents, mark_files, mark_transactions
from ledgerline.operators.profile import document_profile
from ledgerline.operators.refunds import unbacked_refunds
from ledgerline.operators.velocity import velocity_features
from ledgerline.schemas import CARD_TXN_COLUMNS
from ledgerline.session import new_workspace, prepare
from ledgerline.sources import card_files
from ledgerline.sources.tables import read_spread, read_table, spread, table_path
from ledgerline.streaming import jobs as streams

# The run time that the dated card jobs use by default.
AS_OF = datetime(2027, 1, 16, tzinfo=timezone.utc)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(prepare(spark), data_dir, "card_raw")


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "card_txn")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later uses scan typed Parquet
    instead of re-parsing, and the lineage ends here."""
    df.write.parquet(path)
    return spark.read.parquet(path)


# Raw documents.


def card_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid raw documents into the flat card view and quarantine the rest."""
    raw = _raw(spark, data_dir)
    ws = new_workspace(spark, "card-flatten")
    flat, rejects = cards.flatten_with_rejects(raw)
    rejects.write.parquet(f"{ws}/card_quarantine")
    return flat


def card_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw documents per landed file and reason."""
    return cards.quarantine_report(_raw(spark, data_dir))


def card_number_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.card_numbers(_raw(spark, data_dir))


def txn_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.transaction_details(_raw(spark, data_dir))


def txn_small_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.small_amounts(_raw(spark, data_dir))


def txn_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat rows with an id, shifted by one billion; uncapped."""
    return cards.rekey(cards.flatten(_raw(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.late_arrival_report(_raw(spark, data_dir))


def card_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.layer_reconciliation(_raw(spark, data_dir), _txn(spark, data_dir))


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.layer_counts(_raw(spark, data_dir), _txn(spark, data_dir))


# Curated table reports.


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.row_count(_txn(spark, data_dir))


def latest_txn_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_txn_ts(_txn(spark, data_dir))


def approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approval_summary(_txn(spark, data_dir))


def txn_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.preview(_txn(spark, data_dir))


def latest_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.latest_loaded(_txn(spark, data_dir))


def card_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_activity(_txn(spark, data_dir))


def merchant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.merchant_activity(_txn(spark, data_dir))


def card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.card_activity(_txn(spark, data_dir))


def card_merchant_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.merchant_daily_activity(_txn(spark, data_dir))


def card_refund_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.refund_ratio(_txn(spark, data_dir))


def merchant_distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.merchant_distinct_cards_approx(_txn(spark, data_dir))


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.amount_quantiles_approx(_txn(spark, data_dir))


# Quality.


def dq_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ids(_txn(spark, data_dir))


def dq_invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_amounts(_txn(spark, data_dir))


def dq_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_fields(_txn(spark, data_dir))


def dq_bad_card_format(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.bad_card_format(_txn(spark, data_dir))


def dq_large_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.large_amounts(_txn(spark, data_dir))


def dq_metric_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metrics(_txn(spark, data_dir), AS_OF, ["completeness_transaction_id"])


def dq_metric_valid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metrics(_txn(spark, data_dir), AS_OF, ["valid_amounts"])


def dq_metric_valid_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metrics(_txn(spark, data_dir), AS_OF, ["valid_currency"])


def dq_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.metrics(_txn(spark, data_dir), AS_OF, ["dq_snapshot_total"])


def dq_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled quality run: the four metrics from one snapshot, appended to the metrics table."""
    ws = new_workspace(spark, "dq-run")
    rows = quality.metrics(_txn(spark, data_dir), AS_OF).withColumn(
        "recorded_at", F.lit(_now()).cast("timestamp")
    )
    rows.write.mode("append").parquet(f"{ws}/dq_metrics")
    return spark.read.parquet(f"{ws}/dq_metrics")


# Privacy and retention.


def pii_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.pii_classification(spark, _txn(spark, data_dir).columns)


def mask_analyst_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.analyst_view(_txn(spark, data_dir), "ANALYST_ROLE")


def mask_auditor_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.auditor_view(_txn(spark, data_dir))


def mask_column_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.apply_column_policy(_txn(spark, data_dir), "DATA_ENG")


def card_pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated table with digests in place of card numbers.

    Card numbers are hashed on the way from the source, so the job never
    writes one in clear text.
    """
    hashed = f"{new_workspace(spark, 'pseudonymize')}/card_txn"
    privacy.pseudonymize(_txn(spark, data_dir)).write.parquet(hashed)
    return spark.read.parquet(hashed)


def card_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the curated and raw tables without rows older than the three-year horizon."""
    ws = new_workspace(spark, "retention")
    privacy.retain_transactions(_txn(spark, data_dir), AS_OF).write.parquet(f"{ws}/card_txn")
    privacy.retain_documents(_raw(spark, data_dir), AS_OF).write.parquet(f"{ws}/card_raw")
    return spark.read.parquet(f"{ws}/card_txn")


# Merges.


def txn_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the flattened raw table into the curated table; write and return the new version."""
    ws = new_workspace(spark, "upsert")
    flat = _written(spark, cards.flatten(_raw(spark, data_dir)), f"{ws}/card_flat")
    merged = merge.upsert(_txn(spark, data_dir), flat, AS_OF)
    merged.write.parquet(f"{ws}/card_txn")
    return spark.read.parquet(f"{ws}/card_txn")


def txn_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append flat rows whose id is NULL or new to the curated table; return the table."""
    ws = new_workspace(spark, "insert-missing")
    txn = _txn(spark, data_dir)
    flat = _written(spark, cards.flatten(_raw(spark, data_dir)), f"{ws}/card_flat")
    merge.inserts_for_missing(txn, flat, AS_OF).write.parquet(f"{ws}/inserted")
    return txn.select(*CARD_TXN_COLUMNS).unionByName(spark.read.parquet(f"{ws}/inserted"))


# Landing and files.


def card_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the card drop files into the raw table, recording rejected files and elements."""
    files = read_spread(prepare(spark), data_dir, "card_drops")
    ws = new_workspace(spark, "landing")
    loaded, _ = card_files.write_landing(files, _now(), f"{ws}/landed")
    return loaded


def json_array_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid raw documents as gzipped JSON-array files of 100; list the files."""
    ws = new_workspace(spark, "array-sink")
    cards.valid_documents(_raw(spark, data_dir)).select("raw").write.parquet(f"{ws}/docs")
    card_files.write_json_arrays(spark.read.parquet(f"{ws}/docs"), f"{ws}/arrays", per_file=100)
    return card_files.array_file_sizes(spark, f"{ws}/arrays")


def card_land_refine_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """One chained run: land files, insert missing ids, the zero-row re-key, and the staging count.

    Each step appends one row to the run log in the job's workspace.
    """
    ws = new_workspace(spark, "land-refine")
    log = []

    def step(name: str, started: datetime, rows: int) -> None:
        log.append((name, started, _now(), "SUCCEEDED", rows))

    t0 = _now()
    loaded, _ = card_files.write_landing(read_spread(prepare(spark), data_dir, "card_drops"), t0, f"{ws}/landed")
    landed = loaded.select("source_file", "raw", "ingested_at")
    step("land", t0, landed.count())

    raw_after = _raw(spark, data_dir).select("source_file", "raw", "ingested_at").unionByName(landed)
    flat = _written(spark, cards.flatten(raw_after), f"{ws}/card_flat")
    txn = _txn(spark, data_dir)
    t1 = _now()
    merge.inserts_for_missing(txn, flat, t1).write.parquet(f"{ws}/card_txn_inserted")
    inserted = spark.read.parquet(f"{ws}/card_txn_inserted")
    step("insert_missing", t1, inserted.count())

    t2 = _now()
    rekeyed = cards.rekey(flat, limit=0).withColumn("loaded_at", F.lit(t2).cast("timestamp"))
    rekeyed.write.parquet(f"{ws}/card_txn_rekeyed")
    rekeyed_rows = spark.read.parquet(f"{ws}/card_txn_rekeyed")
    step("rekey", t2, rekeyed_rows.count())

    t3 = _now()
    staging_rows = raw_after.count()
    step("count", t3, staging_rows)
    spark.createDataFrame(
        log, "step string, started_at timestamp, finished_at timestamp, state string, rows bigint"
    ).write.mode("append").parquet(f"{ws}/run_log")

    analytical = txn.select(*CARD_TXN_COLUMNS).unionByName(inserted).unionByName(rekeyed_rows)
    return analytical.agg(F.count(F.lit(1)).alias("analytical_rows")).select(
        F.lit(staging_rows).cast("bigint").alias("staging_rows"), "analytical_rows"
    )


# Streams over the raw table.


def card_change_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the raw table as a change stream and append every flat row to the curated table."""
    prepare(spark)
    ws = new_workspace(spark, "change-append")
    streams.append_changes_stream(spark, f"{data_dir}/card_raw.parquet", f"{ws}/appended", f"{ws}/_checkpoint")
    return _txn(spark, data_dir).select(*CARD_TXN_COLUMNS).unionByName(
        spark.read.parquet(f"{ws}/appended").select(*CARD_TXN_COLUMNS)
    )


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw card table as a change feed: existing rows included, each tagged with its action."""
    prepare(spark)
    ws = new_workspace(spark, "changes")
    streams.capture_changes_stream(spark, f"{data_dir}/card_raw.parquet", f"{ws}/changes", f"{ws}/_checkpoint")
    return spark.read.parquet(f"{ws}/changes")


def card_change_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw change stream into the curated table by transaction id."""
    prepare(spark)
    ws = new_workspace(spark, "change-upsert")
    initial = _txn(spark, data_dir)
    streams.upsert_changes_stream(spark, f"{data_dir}/card_raw.parquet", initial, f"{ws}/card_txn", f"{ws}/_checkpoint")
    return streams.curated_table(spark, f"{ws}/card_txn")


def stream_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    ws = new_workspace(spark, "stream-approval")
    streams.approval_summary_stream(spark, f"{data_dir}/card_raw.parquet", f"{ws}/summary", f"{ws}/_checkpoint")
    return spark.read.parquet(f"{ws}/summary")


def stream_dq_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    ws = new_workspace(spark, "stream-dq")
    streams.dq_counters_stream(spark, f"{data_dir}/card_raw.parquet", f"{ws}/counters", f"{ws}/_checkpoint")
    return spark.read.parquet(f"{ws}/counters")


# Loads the consumer had read: every load before this instant.
CONSUMED_BEFORE = datetime(2026, 1, 1, tzinfo=timezone.utc)


def stream_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending raw rows for a consumer that has read every load before 2026-01-01."""
    raw = _raw(spark, data_dir)
    ws = new_workspace(spark, "pending")
    consumer = streams.ChangeConsumer(spark, f"{ws}/consumed_loads")
    consumer.mark_read(raw.filter(F.col("ingested_at") < F.lit(CONSUMED_BEFORE).cast("timestamp")))
    return consumer.pending_summary(raw)


# Erasure requests.


def erase_cards(spark: SparkSession, paths: dict[str, str], cards: list[str], out_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Erase the cards from the three layers; return the report and each layer without them.

    ``paths`` names the Parquet tables ``curated``, ``raw`` and ``landing``.
    One pass counts, for every data file, what it holds of the cards. Only files
    that hold any are then rewritten, to ``out_dir``; the others stay in use as
    they are. Their names are all that comes to the driver.
    """
    layers = {
        "curated": (mark_transactions, "source_file", F.col("_erased") == 0),
        "raw": (mark_documents, "source_file", F.col("_erased") == 0),
        "landing": (mark_files, "file_name", F.col("body").isNotNull()),
    }
    reports, tables = [], {}
    for layer, (mark, file_column, stays) in layers.items():
        table = spark.read.parquet(paths[layer])
        placed = spread(table.select("*", F.col("_metadata.file_path").alias("_file")))
        counts = mark(placed, cards).groupBy("_file", file_column).agg(F.sum("_erased").alias("_erased"), F.sum("_kept").alias("_kept"))
        counts = _written(spark, counts, f"{out_dir}/{layer}-counts")
        reports.append(erasure_report(counts, layer, file_column))
        touched = {row[0] for row in counts.where("_erased > 0").select("_file").distinct().collect()}
        if not touched:
            tables[layer] = table
            continue
        held = spread(spark.read.schema(table.schema).parquet(*touched))
        left = _written(spark, mark(held, cards).where(stays).select(*table.columns), f"{out_dir}/{layer}")
        others = [row[0] for row in counts.select("_file").distinct().collect() if row[0] not in touched]
        tables[layer] = left.union(spark.read.schema(table.schema).parquet(*others)) if others else left
    return reports[0].union(reports[1]).union(reports[2]), tables


def card_subject_erasure(spark: SparkSession, data_dir: str, cards: tuple[str, ...] = ("7356092841736510",)) -> DataFrame:
    """Erase a cardholder's records from landed files, raw and curated table, and report them by file."""
    names = {"curated": "card_txn", "raw": "card_raw", "landing": "card_drops"}
    paths = {layer: table_path(data_dir, name) for layer, name in names.items()}
    return erase_cards(prepare(spark), paths, list(cards), new_workspace(spark, "card-erasure"))[0]


# Watching the data, and features for scoring.


def card_document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the landed documents with their JSON types, frequency and first and last load."""
    return document_profile(_raw(spark, data_dir))


def card_curated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the curated table lags behind the newest landed version of its transactions, by field."""
    return merge.drift(_txn(spark, data_dir), cards.flatten(_raw(spark, data_dir)))


def card_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each curated transaction's card did in the 24 hours before it."""
    return velocity_features(_txn(spark, data_dir))


def card_unbacked_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card refunds with the part that exceeds what the card had spent at the merchant."""
    return unbacked_refunds(_txn(spark, data_dir))
