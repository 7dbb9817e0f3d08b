"""Run-history jobs over the task-run and statement logs of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import runlog, uptime
from ledgerline.session import prepare
from ledgerline.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "task_runs")


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "statement_log")


def runs_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.runs_recent(_runs(spark, data_dir))


def runs_for_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.runs_for_steps(_runs(spark, data_dir))


def run_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_time_totals(_runs(spark, data_dir))


def task_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.task_failure_summary(_runs(spark, data_dir))


def run_time_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.run_time_quantiles_approx(_runs(spark, data_dir))


def statement_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.statement_search(_statements(spark, data_dir))


def statement_kind_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.statement_kind_totals(_statements(spark, data_dir))


def warehouse_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long the warehouse was up and how much of that it worked."""
    return uptime.warehouse_uptime(_statements(spark, data_dir))
