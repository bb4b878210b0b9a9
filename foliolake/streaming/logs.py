"""Streaming jobs for the serving and access logs.

Log rows can arrive days late or duplicated, and none may be lost, so a watermark cannot bound Spark's state.
The jobs therefore avoid the state store: seen IDs are stored in files by day, and aggregates in the target table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, trunc, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.dates import epoch_bucket, utc_date, utc_hour
from foliolake.operators.audit import WRITE_SERVICE
from foliolake.plans.merging import merge_into
from foliolake.runtime import materialize
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse, Progress
from foliolake.streaming.sink import start_stream, get_stream_state_path

HOURLY_KEYS = ("endpoint_name", "hour_start")
SESSION_GAP_SECONDS = 30 * 60


def _deduplicate_across_batches(
    lake: Lakehouse,
    table: str,
    batch_df: DataFrame,
    key_col: str,
    time_col: str,
    progress: Progress,
) -> DataFrame:
    """Return the distinct rows of the batch whose keys were not seen in an earlier batch.

    Duplicates share the same ``time_col`` value, so only IDs from the days in this batch are checked. Each ID is
    recorded once with its batch ID, so a batch replayed after a crash ignores its own entries.
    """
    state_path = f"{get_stream_state_path(lake, table)}/seen"
    batch_id = lit(progress["batch"])

    def to_state_rows(df: DataFrame) -> DataFrame:
        day = utc_date(time_col)
        return df.select(
            key_col,
            day.alias("day"),
            batch_id.alias("batch"),
            trunc(day, "week").alias("week"),
        )

    new_df = batch_df.distinct()
    if lake.exists(table):
        week_by_day = dict(
            to_state_rows(batch_df).select("day", "week").distinct().collect()
        )
        date_filter = col("week").isin(*week_by_day.values()) & col("day").isin(
            *week_by_day
        )
        seen_df = (
            lake.spark.read.schema(to_state_rows(batch_df).schema)
            .parquet(state_path)
            .filter(date_filter)
        )
        # Semi-join the seen IDs against the batch, not the reverse, so Spark can avoid shuffling the larger side.
        duplicate_keys = (
            seen_df.filter(col("batch") != batch_id)
            .select(key_col)
            .join(batch_df.select(key_col), key_col, "semi")
        )
        new_df = new_df.join(duplicate_keys, key_col, "anti")
    new_df = materialize(new_df)
    to_state_rows(new_df).sortWithinPartitions("week", "day").write.parquet(
        state_path, mode="append", partitionBy="week"
    )
    return new_df


def _aggregate_hourly_usage(usage: DataFrame) -> DataFrame:
    metric_cols = [name for name in usage.columns if name not in HOURLY_KEYS]
    return usage.groupBy(*HOURLY_KEYS).agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )


def stream_hourly_usage(
    lake: Lakehouse, calls: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate calls, failures and tokens per endpoint and UTC hour, counting each call once."""
    call_metrics = calls.select(
        "call_id",
        "endpoint_name",
        utc_hour("request_time").alias("hour_start"),
        lit(1).alias("n_calls"),
        when(col("status_code") >= 400, 1).otherwise(0).alias("n_failed"),
        coalesce("input_token_count", lit(0)).alias("input_tokens"),
        coalesce("output_token_count", lit(0)).alias("output_tokens"),
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        new_calls = _deduplicate_across_batches(
            lake, tables.HOURLY_USAGE, batch_df, "call_id", "hour_start", progress
        )
        merge_into(
            lake,
            tables.HOURLY_USAGE,
            new_calls.drop("call_id"),
            HOURLY_KEYS,
            _aggregate_hourly_usage,
            progress=progress,
        )

    return start_stream(lake, tables.HOURLY_USAGE, call_metrics, write_batch, interval)


def _merge_spans_by_group(spans: DataFrame) -> DataFrame:
    """Merge spans into one per ``email`` and ``group``."""
    merged_df = spans.groupBy("email", "group").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"),
        F.sum("n_writes").alias("n_writes"),
    )
    return merged_df.drop("group")


def _merge_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each user's activity spans that overlap or are at most ``gap_seconds`` apart."""
    user_window = Window.partitionBy("email").orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        unix_micros("session_start") - unix_micros(previous_max_end)
        > gap_seconds * 1_000_000
    )
    flagged_df = spans.withColumn("after_a_break", is_new_session)
    return _merge_spans_by_group(
        flagged_df.withColumn("group", count_if("after_a_break").over(user_window))
    )


def stream_sessions(
    lake: Lakehouse,
    events: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize events per user. Inactivity over ``gap_seconds`` ends a session; a late event may merge two.

    Events in the same ``gap_seconds``-wide time bucket always share a session, so they are pre-aggregated. This
    limits skew: even an always-active service account adds only one row per bucket to its window partition.
    """
    event_spans = events.select(
        "event_id",
        "user_identity.email",
        col("event_time").alias("session_start"),
        col("event_time").alias("session_end"),
        lit(1).alias("n_events"),
        when(col("service_name") == WRITE_SERVICE, 1).otherwise(0).alias("n_writes"),
    )
    merge_sessions = partial(_merge_sessions, gap_seconds=gap_seconds)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        new_events = _deduplicate_across_batches(
            lake,
            tables.ACCESS_SESSIONS,
            batch_df,
            "event_id",
            "session_start",
            progress,
        )
        bucketed_df = new_events.withColumn(
            "group", epoch_bucket("session_start", gap_seconds)
        )
        merge_into(
            lake,
            tables.ACCESS_SESSIONS,
            _merge_spans_by_group(bucketed_df),
            ["email"],
            merge_sessions,
            progress=progress,
        )

    return start_stream(
        lake,
        tables.ACCESS_SESSIONS,
        event_spans.filter("email IS NOT NULL"),
        write_batch,
        interval,
    )
