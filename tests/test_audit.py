from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from foliolake.operators import audit, lineage
from foliolake.plans.governance import LOG_COLUMNS, AuditOptions, run_audit_reports
from foliolake.queries import audit as queries
from foliolake.runtime import create_local_df
from foliolake.sources.inputs import read_input
from tests.support import (
    assert_is_percentile,
    assert_same_rows,
    at,
    data_dir,
    collect_dicts,
    read_input_rows,
    make_input_df,
    collect_tuples,
)


def make_timeline_df(spark, *periods):
    """Build the timeline of a single run from (task key, result state, start time, end time) tuples."""
    rows = [
        {
            "job_id": "j",
            "run_id": "r",
            "task_key": task,
            "result_state": state,
            "period_start_time": at(f"2026-06-01T{start}"),
            "period_end_time": end and at(f"2026-06-01T{end}"),
        }
        for task, state, start, end in periods
    ]
    return make_input_df(spark, "run_timeline", rows)


def test_durations_use_whole_seconds(spark):
    intervals = [
        ("10:00:00.9", "10:00:03.1"),
        ("11:00:03", "11:00:00"),
        ("12:00:00", None),
    ]
    timeline_df = make_timeline_df(
        spark, *((None, None, *interval) for interval in reversed(intervals))
    )
    assert collect_tuples(audit.job_run_durations(timeline_df), "duration_mins") == [
        (0.1,),
        (-0.1,),
        (None,),
    ]


def test_run_summary_counts_retries_and_ignores_duplicates(spark):
    failed_attempt = ("load", "FAILED", "10:00:00", "10:00:40")
    timeline_df = make_timeline_df(
        spark,
        failed_attempt,
        failed_attempt,
        ("load", "SUCCEEDED", "10:01:00", "10:01:20"),
        ("load", None, "10:05:00", "10:04:00"),
        ("train", "SUCCEEDED", "10:02:00", "10:03:00"),
        (None, "FAILED", "10:00:00", None),
        (None, "CANCELLED", "10:00:00", None),
        (None, None, "11:00:00", None),
    )
    columns = (
        "result_state",
        "n_tasks",
        "failed_attempts",
        "slowest_task",
        "slowest_task_secs",
    )
    assert collect_tuples(audit.run_summaries(timeline_df), *columns) == [
        ("FAILED", 2, 1, "load", 60)
    ]


def test_cutoff_is_inclusive_only_for_billing(spark):
    cutoff = at("2026-07-08")
    query_history_df = make_input_df(
        spark, "query_history", [{"executed_by": "a@example.org", "start_time": cutoff}]
    )
    assert audit.recent_queries(query_history_df, cutoff).isEmpty()
    assert audit.recent_access(
        make_input_df(spark, "audit_events", [{"event_time": cutoff}]), cutoff
    ).isEmpty()
    billing_df = make_input_df(
        spark, "billing_usage", [{"usage_date": date(2026, 7, 8)}]
    )
    assert audit.recent_billing(billing_df, date(2026, 7, 8)).count() == 1


def test_reports_have_expected_sort_order(spark):
    input_dir = data_dir("sf0.01")
    periods = collect_tuples(
        queries.task_run_durations(spark, input_dir), "job_id", "period_start_time"
    )
    requests = collect_tuples(
        queries.usage_by_entity(spark, input_dir), "total_requests"
    )
    writes = collect_tuples(queries.layer_history(spark, input_dir), "committed_at")
    assert (periods, requests, writes) == (
        sorted(periods),
        sorted(requests)[::-1],
        sorted(writes)[::-1],
    )


def test_latency_percentiles_are_within_error_bound(spark):
    durations = defaultdict(list)
    for statement in read_input_rows(data_dir("sf0.1"), "query_history"):
        if statement["total_duration_ms"] is not None:
            group_key = statement["start_time"].date(), statement["execution_status"]
            durations[group_key].append(statement["total_duration_ms"])
    rows = collect_dicts(queries.query_latency_percentiles(spark, data_dir("sf0.1")))
    assert len(rows) == len(durations)
    for row in rows:
        values = durations[row["day"], row["execution_status"]]
        assert (row["n"], row["max_ms"]) == (len(values), max(values))
        for percentile in (50, 95, 99):
            assert_is_percentile(
                row[f"p{percentile}_ms"], values, percentile / 100, error=0.002
            )


def test_active_user_counts_are_exact_at_low_cardinality(spark):
    emails = defaultdict(list)
    for event in read_input_rows(data_dir("sf0.01"), "audit_events"):
        emails[event["event_time"].date(), event["service_name"]].append(
            (event["user_identity"] or {}).get("email")
        )

    def count_users(day, service, window_days):
        return len(
            {
                email
                for offset in range(window_days)
                for email in emails.get((day - timedelta(offset), service), [])
            }
            - {None}
        )

    expected = [
        (*key, len(group_emails), count_users(*key, 1), count_users(*key, 7))
        for key, group_emails in emails.items()
    ]
    assert_same_rows(
        collect_tuples(queries.daily_active_users(spark, data_dir("sf0.01"))), expected
    )


def test_active_users_counts_empty_email_but_not_null(spark):
    identities = {
        "2026-06-01": {"email": ""},
        "2026-06-07": None,
        "2026-06-08": {"email": None},
    }
    events = [
        {"event_time": at(day), "service_name": "sql", "user_identity": identity}
        for day, identity in identities.items()
    ]
    user_counts_df = audit.active_users(
        make_input_df(spark, "audit_events", events)
    ).orderBy("day")
    assert collect_tuples(user_counts_df, "users_1d", "users_7d") == [
        (1, 1),
        (0, 1),
        (0, 0),
    ]


def test_high_cardinality_user_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    events_df = spark.range(300_000).selectExpr(
        "timestamp_seconds(id % 2 * 86400) AS event_time",
        "'sql' AS service_name",
        "named_struct('email', string(id)) AS user_identity",
    )
    counts, counts_with_duplicates = (
        collect_tuples(audit.active_users(df).orderBy("day"), "users_1d", "users_7d")
        for df in (events_df.coalesce(1), events_df.union(events_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert counts[1] == pytest.approx((150_000, 300_000), rel=0.03)


@pytest.mark.parametrize(
    ("few_paths", "chain_growth"), [(lineage.FEW_PATHS, lineage.CHAIN_GROWTH), (900, 0)]
)
def test_upstream_closure_matches_breadth_first_search(
    spark, monkeypatch, few_paths, chain_growth
):
    monkeypatch.setattr(lineage, "FEW_PATHS", few_paths)
    monkeypatch.setattr(lineage, "CHAIN_GROWTH", chain_growth)
    rng = random.Random(4)
    edges = [(f"t{i + 1}", f"t{i}") for i in range(70)] + [
        ("t0", "t70"),
        ("t5", "t5"),
        ("t1", "t0"),
        ("t1", None),
    ]
    edges += [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(90)]
    expected = []
    for table in {table for table, _ in edges}:
        visited, frontier, hops = {table, None}, {table}, 0
        while (
            frontier := {source for target, source in edges if target in frontier}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            expected += [(table, source, hops) for source in frontier]
    closure_df = lineage.compute_upstream_closure(
        create_local_df(spark, edges, "table_name string, upstream_table string")
    )
    assert_same_rows(collect_tuples(closure_df), expected)


@pytest.fixture
def logs(spark):
    return {name: read_input(spark, data_dir("sf0.01"), name) for name in LOG_COLUMNS}


def test_reports_apply_filters_and_row_limits(lake, logs):
    job_id = logs["run_timeline"].first().job_id
    endpoint = (
        logs["endpoint_usage"].dropna(subset="endpoint_name").first().endpoint_name
    )
    filters = {
        "job_id": job_id,
        "user": "scheduler@ops.example",
        "endpoint": endpoint,
        "table": "no.such_table",
    }
    options = AuditOptions(recent_rows=2, endpoint_rows=3, **filters)
    counts = dict(
        collect_tuples(run_audit_reports(lake, logs, options), "report", "n_rows")
    )
    expected = {
        "recent_access": 2,
        "recent_billing": 2,
        "recent_endpoint_usage": 3,
        "table_write_history": 0,
    }
    assert counts.items() >= expected.items()
    assert set(
        collect_tuples(lake.read("gold.audit_task_run_durations"), "job_id")
    ) == {(job_id,)}
    assert set(collect_tuples(lake.read("gold.audit_recent_access"), "email")) == {
        (options.user,)
    }


def test_audit_fails_fast_on_missing_required_column(lake, logs):
    with pytest.raises(ValueError, match="billing_usage lacks the columns usage_date"):
        run_audit_reports(
            lake, logs | {"billing_usage": logs["billing_usage"].drop("usage_date")}
        )
    assert lake.history().isEmpty()
