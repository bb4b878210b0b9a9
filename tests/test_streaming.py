"""Test that each stream matches its batch result given out-of-order micro-batches and injected failures."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from foliolake.operators.portfolio import with_sector_totals
from foliolake.queries import streams
from foliolake.queries.ingest import GOOD_PAGES_SQL
from foliolake.queries.projects import CLEANED_RECORDS_SQL, feature_rows
from foliolake.sources import tables
from foliolake.sources.inputs import input_path, read_input, stream_input
from foliolake.sources.journal import CommitLog
from foliolake.streaming.logs import stream_hourly_usage, stream_sessions
from foliolake.streaming.projects import stream_bronze, stream_gold, stream_silver
from foliolake.streaming.reports import stream_best_passages, stream_chunks
from tests.support import (
    assert_matches_sql,
    at,
    data_dir,
    make_downloads_df,
    make_input_df,
    collect_tuples,
)


class LandingFolder:
    """Landing directory that serves as the streaming file source for one input table."""

    def __init__(self, spark, folder, name):
        self.files = folder / f"{name}.parquet"
        self.files.mkdir()
        self.stream = stream_input(spark, str(folder), name, files_per_batch=1)

    def deliver(self, table):
        pq.write_table(
            table, self.files / f"part-{len(list(self.files.iterdir()))}.parquet"
        )


@pytest.fixture
def folder():
    return data_dir("sf0.01")


@pytest.fixture
def replay_roughly(spark, tmp_path, monkeypatch, folder):
    """Replay a shuffled table in four batches, crashing just before the second commits and just after the third."""
    original_add = CommitLog.add

    def crash_before_commit(commit_log, entry):
        raise OSError("crashed")

    def crash_after_commit(commit_log, entry):
        original_add(commit_log, entry)
        raise OSError("crashed")

    def replay(name, start_query):
        landing = LandingFolder(spark, tmp_path, name)
        table = pq.read_table(input_path(folder, name))
        shuffled_indices = random.Random(8).sample(
            range(table.num_rows), table.num_rows
        )
        for batch_index, crash in enumerate(
            [None, crash_before_commit, crash_after_commit, None]
        ):
            landing.deliver(table.take(shuffled_indices[batch_index::4]))
            if crash:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(CommitLog, "add", crash)
                    start_query(landing.stream).awaitTermination()
            start_query(landing.stream).awaitTermination()

    return replay


def test_bronze_and_quarantine(lake, folder, replay_roughly):
    replay_roughly("api_pages", lambda pages: stream_bronze(lake, pages))
    columns = ["request_id", "record_key", "fetched_at", *streams.DISPLAY_FIELDS]
    assert_matches_sql(
        lake.read(tables.STREAMED_BRONZE, columns),
        folder,
        streams.STREAM_BRONZE_INGEST_SQL,
    )
    quarantine_sql = f"SELECT request_id FROM api_pages ANTI JOIN ({GOOD_PAGES_SQL}) USING (request_id) WHERE feed = 'projects'"
    assert_matches_sql(
        lake.read(tables.QUARANTINE, ["request_id"]), folder, quarantine_sql
    )
    assert {("no response",), ("invalid JSON",), ("status 429",)} <= set(
        collect_tuples(lake.read(tables.QUARANTINE), "reason")
    )


def test_silver(lake, folder, replay_roughly):
    replay_roughly("projects_raw", lambda records: stream_silver(lake, records))
    assert_matches_sql(
        lake.read(tables.SILVER), folder, streams.STREAM_SILVER_UPSERT_SQL
    )


def test_feed_to_gold(lake, folder, replay_roughly):
    replay_roughly("api_pages", lambda pages: stream_gold(lake, pages))
    silver_df = lake.read(tables.SILVER).withColumnRenamed("loaded_at", "fetched_at")
    assert_matches_sql(
        with_sector_totals(silver_df, lake.read(tables.GOLD)),
        folder,
        streams.STREAM_FEED_TO_GOLD_SQL,
    )


def test_chunks(lake, folder, replay_roughly):
    replay_roughly("report_files", lambda files: stream_chunks(lake, files))
    assert_matches_sql(
        lake.read(tables.CHUNKS), folder, streams.STREAM_REPORT_CHUNKING_SQL
    )


def test_best_passages(spark, lake, folder, replay_roughly):
    questions_df = read_input(spark, folder, "golden_questions")
    replay_roughly(
        "chunk_vectors", lambda chunks: stream_best_passages(lake, questions_df, chunks)
    )
    assert_matches_sql(
        lake.read(tables.BEST_PASSAGES), folder, streams.STREAM_TOP_CHUNKS_SQL
    )


def test_hourly_usage(lake, folder, replay_roughly):
    replay_roughly("endpoint_usage", lambda calls: stream_hourly_usage(lake, calls))
    assert_matches_sql(
        lake.read(tables.HOURLY_USAGE), folder, streams.STREAM_ENDPOINT_USAGE_HOURLY_SQL
    )


def test_sessions(lake, folder, replay_roughly):
    replay_roughly("audit_events", lambda events: stream_sessions(lake, events))
    assert_matches_sql(
        lake.read(tables.ACCESS_SESSIONS), folder, streams.STREAM_ACCESS_SESSIONS_SQL
    )


def test_scoring_query_covers_active_and_proposed_projects(spark, folder):
    scores_df = streams.stream_project_scoring(spark, folder)
    expected_sql = f"""SELECT project_id, loaded_at, commitment_usd IS NULL AS unscored FROM ({CLEANED_RECORDS_SQL})
        WHERE status IN ('Active', 'Proposed')"""
    assert_matches_sql(
        scores_df.selectExpr(
            "project_id", "loaded_at", "p_success IS NULL AS unscored"
        ),
        folder,
        expected_sql,
    )
    joined_df = scores_df.join(
        feature_rows(spark, folder).groupBy("region").avg("label"), "region"
    ).dropna()
    assert (
        np.corrcoef(collect_tuples(joined_df, "p_success", "avg(label)"), rowvar=False)[
            0, 1
        ]
        > 0.2
    )


def test_newer_version_replaces_all_chunks_and_stale_version_is_ignored(
    spark, lake, tmp_path
):
    landing = LandingFolder(spark, tmp_path, "report_files")

    def ingest_and_read_chunks(*files):
        landing.deliver(make_downloads_df(spark, *files).toArrow())
        stream_chunks(lake, landing.stream, size=3, overlap=0).awaitTermination()
        return sorted(collect_tuples(lake.read(tables.CHUNKS), "chunk_id", "text"))

    assert ingest_and_read_chunks(("a", 2, b"abcdef"), ("b", 2, b"xyz")) == [
        ("a_0", "abc"),
        ("a_1", "def"),
        ("b_0", "xyz"),
    ]
    assert ingest_and_read_chunks(("a", 5, b"g"), ("b", 5, b"\xff")) == [("a_0", "g")]
    assert lake.metrics(tables.CHUNKED_VERSIONS)["unreadable"] == 1
    assert ingest_and_read_chunks(("a", 3, b"late"), ("b", 3, b"late")) == [
        ("a_0", "g")
    ]


def test_late_event_merges_two_sessions(spark, lake, tmp_path):
    landing = LandingFolder(spark, tmp_path, "audit_events")

    def ingest_and_get_write_counts(*events):
        defaults = {
            "user_identity": {"email": "a@example.org"},
            "service_name": "commits",
        }
        rows = [
            defaults | {"event_id": event_id, "event_time": at(f"2026-06-01T{time}")}
            for event_id, time in events
        ]
        landing.deliver(make_input_df(spark, "audit_events", rows).toArrow())
        stream_sessions(lake, landing.stream).awaitTermination()
        return [
            count
            for (count,) in collect_tuples(
                lake.read(tables.ACCESS_SESSIONS).orderBy("session_start"), "n_writes"
            )
        ]

    assert ingest_and_get_write_counts(
        (1, "10:00"), (2, "11:00"), (3, "11:30:00.000001")
    ) == [1, 1, 1]
    assert ingest_and_get_write_counts((1, "10:00")) == [1, 1, 1]
    assert ingest_and_get_write_counts() == [1, 1, 1]
    assert ingest_and_get_write_counts((4, "10:30")) == [3, 1]
