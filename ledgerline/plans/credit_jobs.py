"""Credit jobs: loads of the NDJSON feed and staged batches, and portfolio analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cards, credit, history, quality, release, repayment
from ledgerline.session import new_workspace, prepare
from ledgerline.sources.staging import StagingArea
from ledgerline.sources.tables import read_spread, read_table
from ledgerline.streaming import jobs as streams


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(prepare(spark), data_dir, "credit_feed")


def _transit(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "credit_transit")


def load_feed_lines(spark: SparkSession, lines: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Row load: judge each line, append accepted records and quarantine the rest."""
    judged = credit.parse_feed_lines(lines)
    credit.accepted(judged).write.mode("append").parquet(table_dir)
    credit.rejected(judged).write.mode("append").parquet(quarantine_dir)
    return spark.read.parquet(table_dir)


def credit_row_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the NDJSON credit feed into the constrained table; quarantine what breaks it."""
    ws = new_workspace(spark, "credit-row-load")
    return load_feed_lines(spark, _feed(spark, data_dir), f"{ws}/credit_records", f"{ws}/credit_quarantine")


def load_staged(
    spark: SparkSession,
    staging: StagingArea,
    folder: str,
    table_dir: str,
    quarantine_dir: str,
    keep: tuple[str, ...],
    empty_dates: bool = True,
) -> DataFrame:
    """Load one staged batch folder by exact column name, then purge its files.

    Column names are matched case-sensitively: a staged ``txid`` does not fill
    ``TXID``. The purge runs only after both writes have succeeded.
    """
    previous = spark.conf.get("spark.sql.caseSensitive", "false")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        staged = spark.read.parquet(folder)
        judged = credit.judge_transit(staged, keep=keep, empty_dates=empty_dates)
        judged.filter(F.col("reason").isNull()).drop("reason", "fields").write.mode("append").parquet(table_dir)
        judged.filter(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)
    finally:
        spark.conf.set("spark.sql.caseSensitive", previous)
    staging.purge(folder)
    return spark.read.parquet(table_dir)


def credit_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load: feed lines to staged Parquet batches of at most 10,000 rows, loaded by name, purged.

    Lines that are not one JSON object never reach a batch; they are
    quarantined from the line check.
    """
    ws = new_workspace(spark, "credit-bulk-load")
    lines = _feed(spark, data_dir)
    judged = credit.parse_feed_lines(lines)
    judged.filter(F.col("reason") == credit.NOT_JSON).select(
        "feed_file", "line_no", "reason", "fields", "line"
    ).write.parquet(f"{ws}/credit_quarantine_lines")
    staging = StagingArea(spark, f"{ws}/stage")
    folder = staging.stage(credit.feed_as_staged_texts(lines), max_rows=10_000)
    return load_staged(
        spark,
        staging,
        folder,
        f"{ws}/credit_records",
        f"{ws}/credit_quarantine",
        keep=("feed_file", "line_no"),
        empty_dates=False,
    ).select("feed_file", "line_no", *credit.CREDIT_COLUMNS)


def parquet_batch_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the credit feed into staged Parquet batches of at most 10,000 rows; list the files.

    Each writing task caps its files at the batch size, and its remainder is a
    smaller file of its own. Returns one row per staged file with its row count.
    """
    ws = new_workspace(spark, "batch-sink")
    staging = StagingArea(spark, f"{ws}/stage")
    folder = staging.stage(credit.feed_as_staged_texts(_feed(spark, data_dir)), max_rows=10_000)
    return (
        spark.read.parquet(folder)
        .groupBy(F.col("_metadata.file_path").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def credit_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.reject_summary(credit.parse_feed_lines(_feed(spark, data_dir)))


def credit_latest_per_txid(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.latest_per_txid(credit.accepted(credit.parse_feed_lines(_feed(spark, data_dir))))


def credit_vintage_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.vintage_delinquency(credit.accepted(credit.parse_feed_lines(_feed(spark, data_dir))))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected card documents and credit lines per load date and reason."""
    documents = cards.judged_by_load_date(read_spread(prepare(spark), data_dir, "card_raw"))
    lines = credit.judged_by_load_date(
        credit.parse_feed_lines(_feed(spark, data_dir)), read_table(spark, data_dir, "credit_intake")
    )
    judged = documents.select(F.lit("card").alias("feed"), "*").unionByName(
        lines.select(F.lit("credit").alias("feed"), "*")
    )
    return quality.reject_trend(judged)


def credit_stream_autoload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing load of the staged credit batches into the all-nullable table."""
    prepare(spark)
    ws = new_workspace(spark, "credit-autoload")
    schema = _transit(spark, data_dir).schema
    streams.autoload_credit_stream(
        spark, f"{data_dir}/credit_transit.parquet", schema, f"{ws}/credit_records_stream", f"{ws}/_checkpoint"
    )
    return spark.read.parquet(f"{ws}/credit_records_stream")


# Analytics over the staged records, values as given.


def credit_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.delinquency(_transit(spark, data_dir))


def credit_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.portfolio(_transit(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.customer_segments(_transit(spark, data_dir))


def spending_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.spending_behavior(_transit(spark, data_dir))


def customer_repayment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return credit.repayment_kpis(_transit(spark, data_dir))


def ndjson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged credit records as gzipped JSON lines, customer nested; read the lines back."""
    from ledgerline.sources import ndjson

    ws = new_workspace(spark, "ndjson-sink")
    t = _transit(spark, data_dir)
    fields = {n: F.col(n.upper()) for n in credit.CREDIT_COLUMNS if n != "customer"}
    fields["customer"] = credit.customer_fields(F.col("CUSTOMER"))
    ndjson.write_lines(t.select(ndjson.record_json(fields).alias("value")), f"{ws}/credit_ndjson")
    return ndjson.read_lines(spark, f"{ws}/credit_ndjson").select("line")


def credit_default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by default risk: the model scores every staged record, a customer counts by the worst."""
    from ledgerline.operators import risk

    features = risk.risk_features(_transit(spark, data_dir))
    ws = new_workspace(spark, "risk-model")
    features.write.parquet(f"{ws}/features")
    features = spark.read.parquet(f"{ws}/features")
    model = risk.fit_risk_model(features)
    model.write().save(f"{ws}/model")
    return risk.rank_customers(risk.score(model, features))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence, employment and income of every customer with validity periods."""
    return history.customer_history(_transit(spark, data_dir))


def credit_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How loans move between days-past-due bands from one report to the next."""
    return repayment.roll_rates(_transit(spark, data_dir))


def credit_repayment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal and interest due per month over all loans."""
    return repayment.repayment_forecast(_transit(spark, data_dir))


def credit_anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with coarse customer details that always fit at least ten customers."""
    ws = new_workspace(spark, "anonymous-release")

    def write(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{ws}/{name}")
        return spark.read.parquet(f"{ws}/{name}")

    return release.anonymous_release(write(release.customer_details(_transit(spark, data_dir)), "records"), write)
