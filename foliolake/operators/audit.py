"""Governance reports over the platform's job, query, access, serving, billing and write logs.

Each report covers all jobs, users, endpoints or tables unless filtered to one. Timestamp cutoffs should be
timezone-aware.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from foliolake.functions.dates import utc_date, whole_seconds_between
from foliolake.functions.numbers import rounded_ratio
from foliolake.operators.profiling import profile_percentiles
from foliolake.operators.ranking import (
    add_running_totals,
    sort_globally,
    top_n_per_group,
    top_n_rows,
)

# Service name under which the access log records table writes.
WRITE_SERVICE = "commits"
LAYER_TABLES = ("bronze.projects_raw", "silver.projects", "gold.commitments_by_sector")
# A user sketch keeps 2**14 hashes: exact up to that many users, and within about 1% beyond.
USER_SKETCH_BITS = 14


def _apply_optional_filter(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return df if value is None else df.filter(col(column) == value)


def _period_durations(periods: DataFrame, name_column: str) -> DataFrame:
    time_columns = ["period_start_time", "period_end_time"]
    minutes = rounded_ratio(whole_seconds_between(*time_columns), lit(60), 1).alias(
        "duration_mins"
    )
    durations = periods.select(
        "job_id", "run_id", name_column, "result_state", *time_columns, minutes
    )
    return sort_globally(durations, ["job_id", "period_start_time", "run_id"])


def job_run_durations(timeline: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return run-level period durations in minutes, ordered by job and start time. A run's periods aren't merged."""
    return _period_durations(
        _apply_optional_filter(timeline, "job_id", job_id).filter("task_key IS NULL"),
        "run_name",
    )


def task_run_durations(timeline: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return task-level period durations in minutes, ordered by job and start time. Retries aren't merged."""
    return _period_durations(
        _apply_optional_filter(timeline, "job_id", job_id).filter(
            "task_key IS NOT NULL"
        ),
        "task_key",
    )


def job_lookup(timeline: DataFrame, job_id: str | None = None) -> DataFrame:
    """Return every distinct version of each job's name, creator and creation time."""
    detail_columns = ["name", "creator_id", "create_time"]
    jobs = _apply_optional_filter(timeline, "job_id", job_id).select(
        "job_id", *(f"job_info.{name}" for name in detail_columns)
    )
    return jobs.dropna(how="all", subset=detail_columns).distinct()


def _latest_state() -> Column:
    """Build an aggregate struct whose ``result_state`` field is the latest non-null run-level state."""
    has_run_state = expr("task_key IS NULL AND result_state IS NOT NULL")
    return F.max(when(has_run_state, struct("period_start_time", "result_state")))


def run_summaries(timeline: DataFrame) -> DataFrame:
    """Summarize each run: start and end time, final state, task count, failed attempts and slowest task."""
    run_keys = ["job_id", "run_id"]
    periods = timeline.select(
        *run_keys, "task_key", "result_state", "period_start_time", "period_end_time"
    ).distinct()
    seconds = greatest(
        whole_seconds_between("period_start_time", "period_end_time"), lit(0)
    )
    is_task = col("task_key").isNotNull()
    tasks = periods.groupBy(*run_keys, "task_key").agg(
        F.min("period_start_time").alias("started_at"),
        F.max("period_end_time").alias("ended_at"),
        _latest_state().alias("latest"),
        count_if(is_task & (col("result_state") == "FAILED")).alias("failed_attempts"),
        F.sum(seconds).alias("seconds"),
    )
    slowest = F.min(
        when(is_task, struct((-col("seconds")).alias("negated"), "task_key", "seconds"))
    )
    return tasks.groupBy(*run_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.max("latest")["result_state"].alias("result_state"),
        count("task_key").alias("n_tasks"),
        F.sum("failed_attempts").alias("failed_attempts"),
        slowest["task_key"].alias("slowest_task"),
        slowest["seconds"].alias("slowest_task_secs"),
    )


def usage_by_run_outcome(billing: DataFrame, timeline: DataFrame) -> DataFrame:
    """Sum billed usage by job and final run state. Both sides are aggregated to one row per run before the join."""
    run_keys = ["job_id", "run_id"]
    run_usage = (
        billing.select(
            "usage_metadata.job_id", "usage_metadata.run_id", "usage_quantity"
        )
        .filter("job_id IS NOT NULL")
        .groupBy(*run_keys)
        .agg(count("*").alias("records"), F.sum("usage_quantity").alias("quantity"))
    )
    finished_runs = timeline.filter("task_key IS NULL AND result_state IS NOT NULL")
    run_states = finished_runs.groupBy(*run_keys).agg(
        _latest_state()["result_state"].alias("state")
    )
    return (
        run_usage.join(run_states, run_keys, "left")
        .groupBy("job_id", coalesce("state", lit("UNKNOWN")).alias("outcome"))
        .agg(
            F.sum("records").alias("n_records"),
            count("run_id").alias("n_runs"),
            F.sum("quantity").cast("decimal(28,6)").alias("net_quantity"),
        )
    )


def recent_queries(
    history: DataFrame, after: datetime, user: str | None = None, n: int = 20
) -> DataFrame:
    """Return each user's ``n`` latest statements that started strictly after the cutoff."""
    recent = (
        _apply_optional_filter(history, "executed_by", user)
        .filter("executed_by IS NOT NULL")
        .filter(col("start_time") > after)
    )
    return top_n_per_group(
        recent, ["executed_by"], [desc("start_time"), desc("statement_id")], n
    ).select(
        "executed_by",
        "rank",
        "statement_id",
        "statement_text",
        "total_duration_ms",
        "execution_status",
        "start_time",
    )


def query_latency(history: DataFrame) -> DataFrame:
    """Compute the statement count and max, p50, p95 and p99 latency per UTC day and status."""
    with_day = history.withColumn("day", utc_date("start_time"))
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    profile = profile_percentiles(
        with_day, ["day", "execution_status"], "total_duration_ms", percentiles
    )
    return profile.withColumnRenamed("maximum", "max_ms")


def recent_access(
    events: DataFrame, after: datetime, user: str | None = None, n: int = 20
) -> DataFrame:
    """Return the ``n`` latest access events strictly after the cutoff, with the acting user's email."""
    recent = events.filter(col("event_time") > after).select(
        "event_id", "event_time", "user_identity.email", "service_name", "action_name"
    )
    latest = top_n_rows(
        _apply_optional_filter(recent, "email", user),
        [desc("event_time"), desc("event_id")],
        n,
    )
    return latest.select("rank", *recent.columns)


def active_users(events: DataFrame) -> DataFrame:
    """Count events and estimate daily and trailing 7-day active users per service and UTC day.

    The log is aggregated to one sketch per service and day, and each sketch is merged into the seven rolling windows
    that contain it. A theta sketch keeps the lowest hashes, so duplicates and row order do not affect the estimates.
    """
    # The sketch ignores empty strings, so prefix every email.
    user = concat(lit("@"), col("user_identity.email"))
    daily = events.groupBy(utc_date("event_time").alias("seen_on"), "service_name").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(user, USER_SKETCH_BITS).alias("users"),
    )
    is_same_day = col("days_ago") == 0

    def estimate_distinct(sketches: Column) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketches, USER_SKETCH_BITS))

    return (
        daily.withColumn("days_ago", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("seen_on", "days_ago").alias("day"), "service_name")
        .agg(
            F.sum(when(is_same_day, col("n_rows"))).alias("n_rows"),
            estimate_distinct(when(is_same_day, col("users"))).alias("users_1d"),
            estimate_distinct(col("users")).alias("users_7d"),
        )
        .filter("n_rows IS NOT NULL")
    )


def usage_by_entity(usage: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Summarize requests, tokens and first and last request time per served model, by descending request count."""
    return (
        _apply_optional_filter(usage, "endpoint_name", endpoint)
        .groupBy("served_entity_id")
        .agg(
            count("*").alias("total_requests"),
            F.sum("input_token_count").alias("total_input_tokens"),
            F.sum("output_token_count").alias("total_output_tokens"),
            F.min("request_time").alias("first_request"),
            F.max("request_time").alias("last_request"),
        )
        .orderBy(desc("total_requests"), "served_entity_id")
    )


def recent_endpoint_usage(
    usage: DataFrame, endpoint: str | None = None, n: int = 10
) -> DataFrame:
    """Return each endpoint's ``n`` latest usage rows by metering window."""
    filtered = _apply_optional_filter(usage, "endpoint_name", endpoint).filter(
        "endpoint_name IS NOT NULL"
    )
    latest = top_n_per_group(
        filtered, ["endpoint_name"], [desc("window_start_time"), desc("call_id")], n
    )
    return latest.select(
        "endpoint_name",
        "rank",
        *(name for name in usage.columns if name != "endpoint_name"),
    )


def recent_billing(billing: DataFrame, since: date, n: int = 20) -> DataFrame:
    """Return the ``n`` latest billing records on or after ``since``, with their metadata flattened into columns."""
    recent = (
        billing.filter(col("usage_date") >= since)
        .select("*", "usage_metadata.*")
        .drop("usage_metadata")
    )
    return top_n_rows(recent, [desc("usage_date"), desc("record_id")], n).select(
        "rank", *recent.columns
    )


def extract_table_writes(events: DataFrame) -> DataFrame:
    """Extract table writes from the access log using the ``Lakehouse.history`` schema; ``version`` breaks ties."""
    return events.filter(
        (col("service_name") == WRITE_SERVICE) & col("table_name").isNotNull()
    ).selectExpr(
        "table_name",
        "event_id AS version",
        "action_name AS operation",
        "event_time AS committed_at",
        "user_identity.email AS user_name",
        "operation_parameters",
        "operation_metrics",
        "source_tables",
    )


def table_history(writes: DataFrame, table: str | None = None) -> DataFrame:
    """Return every write to each table, with a per-table ``rank`` starting from the latest."""
    detail_columns = [
        "operation",
        "committed_at",
        "user_name",
        "operation_parameters",
        "operation_metrics",
    ]
    filtered = _apply_optional_filter(writes, "table_name", table).select(
        "table_name", "version", *detail_columns
    )
    ranked = add_running_totals(
        filtered,
        [desc("committed_at"), desc("version")],
        {"rank": lit(1)},
        ["table_name"],
    )
    return ranked.select("table_name", "rank", *detail_columns)


def layer_history(writes: DataFrame, tables: Sequence[str] = LAYER_TABLES) -> DataFrame:
    """Return the writes to ``tables`` as one timeline, tagged with their layer, latest first."""
    layer = substring_index("table_name", ".", 1).alias("layer")
    filtered = writes.filter(col("table_name").isin(*tables))
    timeline = filtered.select(
        layer, "operation", "committed_at", "user_name", "version"
    )
    return sort_globally(timeline, [desc("committed_at"), desc("version")]).drop(
        "version"
    )
