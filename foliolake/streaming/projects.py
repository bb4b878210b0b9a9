"""Streaming jobs for feed pages and project records."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.json_text import get_field_as_text
from foliolake.operators.cleaning import (
    FIELD_MAPPING,
    INGESTED_AT,
    clean_records,
    latest_records,
)
from foliolake.operators.features import (
    LEAKAGE_FREE_FEATURES,
    OPEN_STATUSES,
    fill_sentinels,
)
from foliolake.operators.forest import score
from foliolake.operators.paging import PROJECT_FEED, extract_object_records, parse_pages
from foliolake.operators.portfolio import commitments_by_sector
from foliolake.plans.merging import merge_into
from foliolake.runtime import cached
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse, Progress
from foliolake.sources.registry import CHAMPION, ModelRegistry
from foliolake.streaming.sink import (
    is_batch_committed,
    start_stream,
    add_streaming_column,
)


def _append_pages(lake: Lakehouse, batch_df: DataFrame, progress: Progress) -> None:
    with cached(parse_pages(batch_df)) as parsed_df:
        if not is_batch_committed(lake, tables.QUARANTINE, progress):
            failed_df = (
                parsed_df.filter("error IS NOT NULL")
                .drop("page")
                .withColumnRenamed("error", "reason")
            )
            lake.append(tables.QUARANTINE, failed_df, progress=progress)
        records = extract_object_records(parsed_df, with_text=True).select(
            "request_id",
            "record_key",
            "fetched_at",
            *(
                get_field_as_text(col("record"), field).alias(field)
                for field in FIELD_MAPPING.values()
            ),
            "record_json",
            current_timestamp().alias(INGESTED_AT),
        )
        lake.append(tables.STREAMED_BRONZE, records, progress=progress)


def to_silver_input(streamed_bronze: DataFrame) -> DataFrame:
    """Prepare streamed records for silver, using the page fetch time as the load time even for late arrivals."""
    return streamed_bronze.withColumn(INGESTED_AT, col("fetched_at"))


def stream_bronze(
    lake: Lakehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append project records from incoming pages to bronze, and quarantine failed pages with the failure reason.

    Known fields become columns and ``record_json`` stores the full record, so new fields never break the stream.
    """
    project_pages = pages.filter(col("feed") == PROJECT_FEED)
    return start_stream(
        lake,
        tables.STREAMED_BRONZE,
        project_pages,
        partial(_append_pages, lake),
        interval,
    )


def stream_gold(
    lake: Lakehouse, pages: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Process incoming pages through bronze, silver and gold. Run instead of ``stream_bronze``, not alongside it.

    A batch replayed after a crash skips the tables it has already committed to.
    """
    add_streaming_column(lake, tables.SILVER, "loaded_at", "timestamp")

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        if not is_batch_committed(lake, tables.STREAMED_BRONZE, progress):
            _append_pages(lake, batch_df, progress)
        if not is_batch_committed(lake, tables.SILVER, progress):
            records = clean_records(
                to_silver_input(lake.last_written(tables.STREAMED_BRONZE))
            )
            merge_into(
                lake,
                tables.SILVER,
                records,
                ["project_id"],
                latest_records,
                progress=progress,
            )
        lake.write(
            tables.GOLD,
            commitments_by_sector(lake.read(tables.SILVER)),
            progress=progress,
        )

    return start_stream(
        lake,
        tables.GOLD,
        pages.filter(col("feed") == PROJECT_FEED),
        write_batch,
        interval,
    )


def stream_silver(
    lake: Lakehouse,
    bronze: DataFrame,
    mapping: Mapping[str, str] = FIELD_MAPPING,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert records into silver, storing ``loaded_at`` so a late or duplicate record never overwrites a newer one.

    Rows written by a batch job have no ``loaded_at``, so any incoming record replaces them.
    """
    add_streaming_column(lake, tables.SILVER, "loaded_at", "timestamp")

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        merge_into(
            lake,
            tables.SILVER,
            batch_df,
            ["project_id"],
            latest_records,
            progress=progress,
        )

    return start_stream(
        lake, tables.SILVER, clean_records(bronze, mapping), write_batch, interval
    )


def stream_scores(
    lake: Lakehouse,
    bronze: DataFrame,
    version_or_alias: int | str = CHAMPION,
    mapping: Mapping[str, str] = FIELD_MAPPING,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a score for each incoming record of an active or proposed project. The model is loaded once."""
    model = ModelRegistry(lake).load(version_or_alias)
    records = fill_sentinels(
        clean_records(bronze, mapping).filter(col("status").isin(*OPEN_STATUSES))
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(batch_df):
            lake.append(
                tables.STREAMED_SCORES,
                score(model, batch_df).drop("prediction"),
                progress=progress,
            )

    features_df = records.select("project_id", "loaded_at", *LEAKAGE_FREE_FEATURES)
    return start_stream(
        lake, tables.STREAMED_SCORES, features_df, write_batch, interval
    )
