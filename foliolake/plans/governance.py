"""Build and write the ten governance reports in a single run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from foliolake.functions.dates import utc_midnight
from foliolake.operators import audit
from foliolake.runtime import in_parallel, require_columns
from foliolake.sources.lakehouse import Lakehouse

# Columns that the reports require from each log.
LOG_COLUMNS = {
    "run_timeline": "job_id run_id task_key run_name result_state period_start_time period_end_time job_info",
    "query_history": "statement_id statement_text executed_by total_duration_ms execution_status start_time",
    "audit_events": """event_id event_time user_identity service_name action_name table_name
        operation_parameters operation_metrics source_tables""",
    "endpoint_usage": """call_id served_entity_id endpoint_name request_time window_start_time
        input_token_count output_token_count""",
    "billing_usage": "record_id usage_date usage_metadata",
}
# Event-time column of each report.
TIME_COLUMNS = {
    "job_run_durations": "period_start_time",
    "task_run_durations": "period_start_time",
    "job_directory": "create_time",
    "recent_queries_per_user": "start_time",
    "recent_access": "event_time",
    "usage_by_entity": "last_request",
    "recent_endpoint_usage": "window_start_time",
    "recent_billing": "usage_date",
    "table_write_history": "committed_at",
    "layer_history": "committed_at",
}


@dataclass(frozen=True)
class AuditOptions:
    """Time cutoffs, row limits and optional job, user, endpoint and table filters for the reports."""

    after: datetime = datetime(2026, 7, 8, tzinfo=UTC)
    billing_since: date = date(2026, 7, 6)
    recent_rows: int = 20
    endpoint_rows: int = 10
    job_id: str | None = None
    user: str | None = None
    endpoint: str | None = None
    table: str | None = None


def run_audit_reports(
    lake: Lakehouse,
    logs: Mapping[str, DataFrame],
    options: AuditOptions = AuditOptions(),
) -> DataFrame:
    """Overwrite every ``gold.audit_<report>`` table and return each one's row count and time range."""
    for name, columns in LOG_COLUMNS.items():
        require_columns(logs[name], columns.split(), f"The log {name}")
    timeline = logs["run_timeline"]
    events = logs["audit_events"]
    usage = logs["endpoint_usage"]
    billing = logs["billing_usage"]
    recent_kwargs = {
        "after": options.after,
        "user": options.user,
        "n": options.recent_rows,
    }
    writes = audit.extract_table_writes(events)
    report_builders = {
        "job_run_durations": partial(audit.job_run_durations, timeline, options.job_id),
        "task_run_durations": partial(
            audit.task_run_durations, timeline, options.job_id
        ),
        "job_directory": partial(audit.job_lookup, timeline, options.job_id),
        "recent_queries_per_user": partial(
            audit.recent_queries, logs["query_history"], **recent_kwargs
        ),
        "recent_access": partial(audit.recent_access, events, **recent_kwargs),
        "usage_by_entity": partial(audit.usage_by_entity, usage, options.endpoint),
        "recent_endpoint_usage": partial(
            audit.recent_endpoint_usage, usage, options.endpoint, options.endpoint_rows
        ),
        "recent_billing": partial(
            audit.recent_billing, billing, options.billing_since, options.recent_rows
        ),
        "table_write_history": partial(audit.table_history, writes, options.table),
        "layer_history": partial(audit.layer_history, writes),
    }

    def write_report(report: str) -> DataFrame:
        report_df = lake.write(f"gold.audit_{report}", report_builders[report]())
        time_column = TIME_COLUMNS[report]
        event_time = (
            utc_midnight(time_column)
            if dict(report_df.dtypes)[time_column] == "date"
            else col(time_column)
        )
        return report_df.agg(
            lit(report).alias("report"),
            count("*").alias("n_rows"),
            F.min(event_time).alias("oldest"),
            F.max(event_time).alias("newest"),
        )

    return reduce(
        DataFrame.unionByName,
        in_parallel(
            lake.spark, [partial(write_report, report) for report in report_builders]
        ),
    )
