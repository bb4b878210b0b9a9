"""Queries on the platform's logs, with the default cut-offs of ``AuditOptions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators import audit
from foliolake.operators.lineage import extract_lineage_edges, compute_upstream_closure
from foliolake.plans.governance import LOG_COLUMNS, AuditOptions, run_audit_reports
from foliolake.sources.inputs import inspect_input, read_input
from foliolake.sources.lakehouse import Lakehouse

PERIOD_SECONDS_SQL = "(floor(epoch(period_end_time)) - floor(epoch(period_start_time)))"
PERIODS_SQL = f"SELECT * EXCLUDE (job_info), round({PERIOD_SECONDS_SQL} / 6) / 10 AS duration_mins FROM run_timeline"

JOB_RUN_DURATIONS_SQL = (
    f"SELECT * EXCLUDE (task_key) FROM ({PERIODS_SQL}) WHERE task_key IS NULL"
)


def job_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and duration of each job run period."""
    return audit.job_run_durations(read_input(spark, data_dir, "run_timeline"))


TASK_RUN_DURATIONS_SQL = (
    f"SELECT * EXCLUDE (run_name) FROM ({PERIODS_SQL}) WHERE task_key IS NOT NULL"
)


def task_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state and duration of each task run period."""
    return audit.task_run_durations(read_input(spark, data_dir, "run_timeline"))


JOB_DIRECTORY_SQL = """
SELECT DISTINCT * FROM (SELECT job_id, job_info.* FROM run_timeline)
WHERE name IS NOT NULL OR creator_id IS NOT NULL OR create_time IS NOT NULL"""


def job_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, creator and creation time for every version of each job."""
    return audit.job_lookup(read_input(spark, data_dir, "run_timeline"))


RUN_STATES_SQL = """
SELECT job_id, run_id, result_state FROM run_timeline WHERE task_key IS NULL AND result_state IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id, run_id ORDER BY period_start_time DESC, result_state DESC) = 1"""

JOB_RUN_SUMMARY_SQL = f"""
WITH periods AS (SELECT DISTINCT * EXCLUDE (run_name, job_info) FROM run_timeline), runs AS (
    SELECT job_id, run_id, min(period_start_time) AS started_at, max(period_end_time) AS ended_at,
           count(DISTINCT task_key) AS n_tasks, count(task_key) FILTER (result_state = 'FAILED') AS failed_attempts
    FROM periods GROUP BY ALL
), slowest AS (
    SELECT job_id, run_id, task_key AS slowest_task, sum(greatest({PERIOD_SECONDS_SQL}, 0))::BIGINT AS slowest_task_secs
    FROM periods WHERE task_key IS NOT NULL GROUP BY job_id, run_id, task_key
    QUALIFY row_number() OVER (PARTITION BY job_id, run_id ORDER BY slowest_task_secs DESC, task_key) = 1
)
SELECT job_id, run_id, started_at, ended_at, result_state, n_tasks, failed_attempts, slowest_task, slowest_task_secs
FROM runs LEFT JOIN ({RUN_STATES_SQL}) USING (job_id, run_id) LEFT JOIN slowest USING (job_id, run_id)"""


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job run with its start and end times, final state and slowest task."""
    return audit.run_summaries(read_input(spark, data_dir, "run_timeline"))


JOB_USAGE_BY_OUTCOME_SQL = f"""
SELECT job_id, coalesce(result_state, 'UNKNOWN') AS outcome, count(*) AS n_records, count(DISTINCT run_id) AS n_runs,
       sum(usage_quantity)::DECIMAL(28, 6) AS net_quantity
FROM (SELECT usage_metadata.*, usage_quantity FROM billing_usage) LEFT JOIN ({RUN_STATES_SQL}) USING (job_id, run_id)
WHERE job_id IS NOT NULL GROUP BY ALL"""


def job_usage_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billed usage by job and run outcome to show the cost of failed runs."""
    billing = read_input(spark, data_dir, "billing_usage")
    timeline = read_input(spark, data_dir, "run_timeline")
    return audit.usage_by_run_outcome(billing, timeline)


RECENT_QUERIES_PER_USER_SQL = """
SELECT executed_by, (row_number() OVER newest_first)::INT AS rank, * EXCLUDE (executed_by)
FROM query_history WHERE executed_by IS NOT NULL AND start_time > TIMESTAMPTZ '2026-07-08 00:00:00+00'
WINDOW newest_first AS (PARTITION BY executed_by ORDER BY start_time DESC, statement_id DESC)
QUALIFY rank <= 20"""


def recent_queries_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 20 most recent SQL statements after the cut-off."""
    return audit.recent_queries(
        read_input(spark, data_dir, "query_history"), AuditOptions.after
    )


def query_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency of SQL statements per day and status."""
    return audit.query_latency(read_input(spark, data_dir, "query_history"))


RECENT_ACCESS_SQL = """
SELECT (row_number() OVER (ORDER BY event_time DESC, event_id DESC))::INT AS rank, event_id, event_time,
       user_identity.email AS email, service_name, action_name
FROM audit_events WHERE event_time > TIMESTAMPTZ '2026-07-08 00:00:00+00' QUALIFY rank <= 20"""


def recent_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent access events after the cut-off."""
    return audit.recent_access(
        read_input(spark, data_dir, "audit_events"), AuditOptions.after
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's approximate distinct user count per day and over the trailing week."""
    return audit.active_users(read_input(spark, data_dir, "audit_events"))


USAGE_BY_ENTITY_SQL = """
SELECT served_entity_id, count(*) AS total_requests, sum(input_token_count)::BIGINT AS total_input_tokens,
       sum(output_token_count)::BIGINT AS total_output_tokens, min(request_time) AS first_request,
       max(request_time) AS last_request
FROM endpoint_usage GROUP BY ALL"""


def usage_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and token totals for each served model, highest usage first."""
    return audit.usage_by_entity(read_input(spark, data_dir, "endpoint_usage"))


RECENT_ENDPOINT_USAGE_SQL = """
SELECT endpoint_name, (row_number() OVER newest_first)::INT AS rank, * EXCLUDE (endpoint_name)
FROM endpoint_usage WHERE endpoint_name IS NOT NULL
WINDOW newest_first AS (PARTITION BY endpoint_name ORDER BY window_start_time DESC NULLS LAST, call_id DESC)
QUALIFY rank <= 10"""


def recent_endpoint_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most recent usage rows for each serving endpoint."""
    return audit.recent_endpoint_usage(read_input(spark, data_dir, "endpoint_usage"))


RECENT_BILLING_SQL = """
SELECT (row_number() OVER (ORDER BY usage_date DESC, record_id DESC))::INT AS rank, * EXCLUDE (usage_metadata),
       usage_metadata.*
FROM billing_usage WHERE usage_date >= DATE '2026-07-06' QUALIFY rank <= 20"""


def recent_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent billing records on or after the cut-off date."""
    return audit.recent_billing(
        read_input(spark, data_dir, "billing_usage"), AuditOptions.billing_since
    )


def _read_table_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.extract_table_writes(read_input(spark, data_dir, "audit_events"))


TABLE_WRITE_HISTORY_SQL = """
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY event_time DESC, event_id DESC) AS rank,
       action_name AS operation, event_time AS committed_at, user_identity.email AS user_name,
       operation_parameters, operation_metrics
FROM audit_events WHERE service_name = 'commits' AND table_name IS NOT NULL"""


def table_write_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's writes, ranked newest first, with the user, operation parameters and metrics."""
    return audit.table_history(_read_table_writes(spark, data_dir))


LAYER_HISTORY_SQL = f"""
SELECT split_part(table_name, '.', 1) AS layer, operation, committed_at, user_name FROM ({TABLE_WRITE_HISTORY_SQL})
WHERE table_name IN ('bronze.projects_raw', 'silver.projects', 'gold.commitments_by_sector')"""


def layer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined write history of the bronze, silver and gold tables."""
    return audit.layer_history(_read_table_writes(spark, data_dir))


TABLE_LINEAGE_CLOSURE_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT *
    FROM (SELECT table_name, unnest(source_tables) AS source FROM audit_events WHERE service_name = 'commits')
    WHERE table_name <> source
), reached(table_name, upstream_table, hops) USING KEY (table_name, upstream_table) AS (
    SELECT table_name, source, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.table_name, l.source, r.hops + 1 FROM reached r JOIN links l ON l.table_name = r.upstream_table
    WHERE r.table_name <> l.source AND NOT EXISTS (
        FROM recurring.reached known WHERE known.table_name = r.table_name AND known.upstream_table = l.source)
)
FROM reached"""


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's direct and transitive upstream tables, for impact analysis of a bad load."""
    return compute_upstream_closure(
        extract_lineage_edges(_read_table_writes(spark, data_dir))
    )


AUDIT_REPORT_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{report}' AS report, count(*) AS n_rows, min({time_expr}) AS oldest, max({time_expr}) AS newest FROM ({sql})"
    for report, time_expr, sql in (
        ("job_run_durations", "period_start_time", JOB_RUN_DURATIONS_SQL),
        ("task_run_durations", "period_start_time", TASK_RUN_DURATIONS_SQL),
        ("job_directory", "create_time", JOB_DIRECTORY_SQL),
        ("recent_queries_per_user", "start_time", RECENT_QUERIES_PER_USER_SQL),
        ("recent_access", "event_time", RECENT_ACCESS_SQL),
        ("usage_by_entity", "last_request", USAGE_BY_ENTITY_SQL),
        ("recent_endpoint_usage", "window_start_time", RECENT_ENDPOINT_USAGE_SQL),
        ("recent_billing", "to_timestamp(epoch(usage_date))", RECENT_BILLING_SQL),
        ("table_write_history", "committed_at", TABLE_WRITE_HISTORY_SQL),
        ("layer_history", "committed_at", LAYER_HISTORY_SQL),
    )
)


def audit_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten governance reports and return each report's row count and time range."""
    logs = {name: inspect_input(spark, data_dir, name) for name in LOG_COLUMNS}
    return run_audit_reports(Lakehouse.scratch(spark), logs)
