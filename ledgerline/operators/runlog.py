"""Run-history reports over the task-run and statement logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The card flow's scheduled steps: generate, process files, refine.
CARD_FLOW_TASKS = ("GENERATE_TASK", "PROCESS_FILES_TASK", "REFINE_TASK")

# Statement texts that load the raw card table or merge into the curated one.
CARD_STATEMENT_PATTERNS = ("COPY INTO CC_TRANS_STAGING", "MERGE into CC_TRANS_ALL")

# Leading white space and whole '--' comment lines before a statement's first word.
_LEADING_COMMENTS = r"^(?:\s*--[^\n]*(?:\n|$))*\s*"

RUNS_RECENT_SQL = """
SELECT * FROM task_runs ORDER BY scheduled_time DESC, run_id DESC LIMIT 50
"""

RUNS_FOR_STEPS_SQL = """
SELECT * FROM task_runs
WHERE task_name IN ('GENERATE_TASK', 'PROCESS_FILES_TASK', 'REFINE_TASK')
ORDER BY scheduled_time DESC, run_id DESC LIMIT 50
"""

RUN_TIME_TOTALS_SQL = """
SELECT task_name, CAST(sum(execution_time_ms) AS BIGINT) AS total_exec_ms, count(*) AS runs
FROM task_runs WHERE task_name IN ('GENERATE_TASK', 'PROCESS_FILES_TASK', 'REFINE_TASK')
GROUP BY task_name
"""

STATEMENT_SEARCH_SQL = """
SELECT query_text, total_elapsed_time, execution_status FROM statement_log
WHERE contains(lower(query_text), lower('COPY INTO CC_TRANS_STAGING'))
   OR contains(lower(query_text), lower('MERGE into CC_TRANS_ALL'))
ORDER BY start_time DESC, query_id DESC LIMIT 20
"""

TASK_FAILURE_SUMMARY_SQL = """
SELECT task_name, count(*) AS runs,
       count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE state = 'FAILED') AS failed,
       count(*) FILTER (WHERE state = 'SKIPPED') AS skipped,
       count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       CASE WHEN count(*) FILTER (WHERE state IN ('SUCCEEDED', 'FAILED')) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE state = 'FAILED') AS DOUBLE)
                 / count(*) FILTER (WHERE state IN ('SUCCEEDED', 'FAILED')) END AS failure_share,
       avg(execution_time_ms) AS mean_exec_ms
FROM task_runs GROUP BY task_name
"""

STATEMENT_KIND_TOTALS_SQL = """
SELECT upper(regexp_extract(regexp_replace(query_text, '^(\\s*--[^\\n]*(\\n|$))*\\s*', ''), '^\\S+', 0)) AS kind,
       count(*) AS statements,
       CAST(sum(total_elapsed_time) AS BIGINT) AS total_elapsed_ms,
       count(*) FILTER (WHERE execution_status IN ('FAIL', 'INCIDENT')) AS failures
FROM statement_log GROUP BY 1
"""


def runs_recent(runs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` runs scheduled last; ties by run id, newest first."""
    return runs.orderBy(F.col("scheduled_time").desc(), F.col("run_id").desc()).limit(k)


def runs_for_steps(runs: DataFrame, tasks: tuple[str, ...] = CARD_FLOW_TASKS, k: int = 50) -> DataFrame:
    """The ``k`` latest runs of the named tasks."""
    return runs_recent(runs.filter(F.col("task_name").isin(*tasks)), k)


def run_time_totals(runs: DataFrame, tasks: tuple[str, ...] = CARD_FLOW_TASKS) -> DataFrame:
    """Total execution time and run count per named task."""
    return (
        runs.filter(F.col("task_name").isin(*tasks))
        .groupBy("task_name")
        .agg(F.sum("execution_time_ms").cast("bigint").alias("total_exec_ms"), F.count(F.lit(1)).alias("runs"))
    )


def statement_search(
    statements: DataFrame, patterns: tuple[str, ...] = CARD_STATEMENT_PATTERNS, k: int = 20
) -> DataFrame:
    """Text, duration and status of the ``k`` latest statements containing any pattern, in any case."""
    text = F.lower(F.col("query_text"))
    cond = None
    for p in patterns:
        c = F.contains(text, F.lit(p.lower()))
        cond = c if cond is None else cond | c
    return (
        statements.filter(cond)
        .orderBy(F.col("start_time").desc(), F.col("query_id").desc())
        .limit(k)
        .select("query_text", "total_elapsed_time", "execution_status")
    )


def task_failure_summary(runs: DataFrame) -> DataFrame:
    """Per task: runs by final state, failure share and mean run time."""
    def n(state):
        return F.count(F.when(F.col("state") == state, 1))

    finished = n("SUCCEEDED") + n("FAILED")
    return runs.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        n("SUCCEEDED").alias("succeeded"),
        n("FAILED").alias("failed"),
        n("SKIPPED").alias("skipped"),
        n("CANCELLED").alias("cancelled"),
        F.when(finished > 0, n("FAILED") / finished).alias("failure_share"),
        F.avg("execution_time_ms").alias("mean_exec_ms"),
    )


def statement_kind(text_col: str = "query_text") -> F.Column:
    """First word of a statement after leading white space and '--' comment lines, upper-cased."""
    body = F.regexp_replace(F.col(text_col), _LEADING_COMMENTS, "")
    return F.upper(F.regexp_extract(body, r"^(\S+)", 1))


def statement_kind_totals(statements: DataFrame) -> DataFrame:
    """Statements, total elapsed time and failures per kind of statement."""
    return statements.groupBy(statement_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("total_elapsed_time").cast("bigint").alias("total_elapsed_ms"),
        F.count(F.when(F.col("execution_status").isin("FAIL", "INCIDENT"), 1)).alias("failures"),
    )


def run_time_quantiles_approx(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 run time per task (rank error 1/accuracy)."""
    q = F.percentile_approx("execution_time_ms", [0.5, 0.95], accuracy)
    return (
        runs.filter(F.col("execution_time_ms").isNotNull())
        .groupBy("task_name")
        .agg(q.alias("_q"))
        .select("task_name", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))
    )
