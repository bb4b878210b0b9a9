"""Queries that run a streaming job over an input table's available files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators.cleaning import FIELD_MAPPING
from foliolake.operators.portfolio import with_sector_totals
from foliolake.plans.training import train_champion
from foliolake.queries.ingest import PAGE_ENTRIES_SQL, DISPLAY_FIELDS, SHOWN_FIELDS_SQL
from foliolake.queries.projects import LATEST_RECORDS_SQL, feature_rows
from foliolake.queries.reports import NEWEST_CHUNKS_SQL
from foliolake.queries.search import RETRIEVE_TOP_CHUNKS_SQL
from foliolake.sources import tables
from foliolake.sources.inputs import read_input, stream_input
from foliolake.sources.lakehouse import Lakehouse
from foliolake.streaming.logs import stream_hourly_usage, stream_sessions
from foliolake.streaming.projects import (
    stream_bronze,
    stream_gold,
    stream_scores,
    stream_silver,
)
from foliolake.streaming.reports import stream_best_passages, stream_chunks

STREAM_BRONZE_INGEST_SQL = f"""
SELECT request_id, record_key, fetched_at, {SHOWN_FIELDS_SQL}
FROM ({PAGE_ENTRIES_SQL}) WHERE feed = 'projects' AND is_object"""


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append project records to bronze as feed pages arrive, quarantining failed pages."""
    lake = Lakehouse.scratch(spark)
    stream_bronze(lake, stream_input(spark, data_dir, "api_pages")).awaitTermination()
    return lake.read(
        tables.STREAMED_BRONZE,
        ["request_id", "record_key", "fetched_at", *DISPLAY_FIELDS],
    )


STREAM_SILVER_UPSERT_SQL = LATEST_RECORDS_SQL


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming bronze records into silver."""
    lake = Lakehouse.scratch(spark)
    stream_silver(
        lake, stream_input(spark, data_dir, "projects_raw")
    ).awaitTermination()
    return lake.read(tables.SILVER)


STREAM_FEED_TO_GOLD_SQL = f"""
WITH projects_raw AS (
    SELECT {", ".join(f"(record ->> '{field}') AS {field}" for field in FIELD_MAPPING.values())},
           fetched_at AS _ingested_at
    FROM ({PAGE_ENTRIES_SQL}) WHERE feed = 'projects' AND is_object
)
SELECT * RENAME (loaded_at AS fetched_at), sum(commitment_usd) OVER sector AS sector_commitment_usd,
       count(*) OVER sector AS sector_project_count
FROM ({LATEST_RECORDS_SQL}) WINDOW sector AS (PARTITION BY region, primary_sector)"""


def stream_feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed pages through bronze and silver to gold, and return each project with its sector totals."""
    lake = Lakehouse.scratch(spark)
    stream_gold(lake, stream_input(spark, data_dir, "api_pages")).awaitTermination()
    silver_df = lake.read(tables.SILVER).withColumnRenamed("loaded_at", "fetched_at")
    return with_sector_totals(silver_df, lake.read(tables.GOLD))


STREAM_REPORT_CHUNKING_SQL = NEWEST_CHUNKS_SQL


def stream_report_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk reports as they are downloaded, replacing a document's chunks when a newer version arrives."""
    lake = Lakehouse.scratch(spark)
    stream_chunks(
        lake, stream_input(spark, data_dir, "report_files")
    ).awaitTermination()
    return lake.read(tables.CHUNKS)


STREAM_TOP_CHUNKS_SQL = RETRIEVE_TOP_CHUNKS_SQL


def stream_top_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five chunks for each golden question as new chunks are indexed."""
    lake = Lakehouse.scratch(spark)
    questions_df = read_input(spark, data_dir, "golden_questions")
    stream_best_passages(
        lake, questions_df, stream_input(spark, data_dir, "chunk_vectors")
    ).awaitTermination()
    return lake.read(tables.BEST_PASSAGES)


STREAM_ENDPOINT_USAGE_HOURLY_SQL = """
SELECT endpoint_name, to_timestamp(floor(epoch(request_time) / 3600) * 3600) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (status_code >= 400) AS n_failed, coalesce(sum(input_token_count), 0)::BIGINT AS input_tokens,
       coalesce(sum(output_token_count), 0)::BIGINT AS output_tokens
FROM (SELECT DISTINCT * FROM endpoint_usage) GROUP BY ALL"""


def stream_endpoint_usage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate calls and aggregate requests, failures and tokens by endpoint and hour."""
    lake = Lakehouse.scratch(spark)
    stream_hourly_usage(
        lake, stream_input(spark, data_dir, "endpoint_usage")
    ).awaitTermination()
    return lake.read(tables.HOURLY_USAGE)


STREAM_ACCESS_SESSIONS_SQL = """
WITH events AS (
    SELECT DISTINCT event_id, user_identity.email AS email, event_time, service_name FROM audit_events
    WHERE user_identity.email IS NOT NULL
), pauses AS (
    SELECT *, epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY email ORDER BY event_time) AS pause
    FROM events
)
SELECT email, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS n_events,
       count(*) FILTER (service_name = 'commits') AS n_writes
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY email ORDER BY event_time) AS session
      FROM pauses)
GROUP BY email, session"""


def stream_access_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the access log by user and count the table writes in each session."""
    lake = Lakehouse.scratch(spark)
    stream_sessions(
        lake, stream_input(spark, data_dir, "audit_events")
    ).awaitTermination()
    return lake.read(tables.ACCESS_SESSIONS)


def stream_project_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the champion model, then score active and proposed project records as they arrive."""
    lake = Lakehouse.scratch(spark)
    train_champion(lake, feature_rows(spark, data_dir), keep_scores=False)
    stream_scores(
        lake, stream_input(spark, data_dir, "projects_raw")
    ).awaitTermination()
    return lake.read(tables.STREAMED_SCORES)
