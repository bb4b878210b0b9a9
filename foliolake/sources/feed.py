"""Read the live paginated search API from executors, logging request attempts in the format used for replay."""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from json import loads
from typing import Any
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from foliolake.operators.paging import PaginationConfig, trace_pagination
from foliolake.runtime import materialize
from foliolake.sources.http import Fetch, http_get

ATTEMPT_SCHEMA = pa.schema(
    {
        "pull_id": pa.int64(),
        "page_offset": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def add_query_params(url: str, params: dict[str, Any]) -> str:
    """Append query parameters to ``url``."""
    return f"{url}{'&' if '?' in url else '?'}{urlencode(params)}"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _is_valid_page(status: int | None, body: str | None) -> bool:
    try:
        return status == 200 and isinstance(
            loads(body, parse_constant=_reject_json_constant), dict
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class FeedClient:
    """API client with rate limiting and retries. Durations are in seconds; ``backoff`` doubles with each failure.

    ``look_ahead`` is the number of pages prefetched per pull before its stop conditions are checked again.
    """

    fetch: Fetch = http_get
    connections: int = 4
    look_ahead: int = 32
    pause: float = 0.5
    backoff: float = 1.0
    timeout: float = 60

    def try_page(
        self, url: str, offset: int, config: PaginationConfig
    ) -> Iterator[dict[str, Any]]:
        """Request one page, yielding each attempt until one succeeds or retries are exhausted."""
        page_url = add_query_params(
            url, {"format": "json", "rows": config.page_size, "os": offset}
        )
        for attempt in range(1, config.attempts + 1):
            time.sleep(
                self.pause if attempt == 1 else self.backoff * 2 ** (attempt - 2)
            )
            try:
                status, content = self.fetch(page_url, self.timeout)
                body = content.decode(errors="replace")
            except Exception:
                status, body = None, None
            yield {
                "attempt": attempt,
                "fetched_at": datetime.now(UTC),
                "http_status": status,
                "body": body,
            }
            if _is_valid_page(status, body):
                return


def _request_pages(
    pending_df: DataFrame, config: PaginationConfig, client: FeedClient
) -> DataFrame:
    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                attempts = [
                    page | attempt
                    for attempt in client.try_page(
                        page["url"], page["page_offset"], config
                    )
                ]
                yield pa.RecordBatch.from_pylist(attempts, ATTEMPT_SCHEMA)

    attempts_df = pending_df.repartition(client.connections).mapInArrow(
        fetch_pages, from_arrow_schema(ATTEMPT_SCHEMA)
    )
    request_id = xxhash64(lit(config.feed), "pull_id", "page_offset", "attempt")
    return materialize(
        attempts_df.select(
            request_id.alias("request_id"), lit(config.feed).alias("feed"), "*"
        )
    )


def _get_pending_pages(
    attempts_df: DataFrame, config: PaginationConfig, look_ahead: int
) -> DataFrame:
    """Return the next offsets for each pull that has reached an unrequested page, bounded by its reported total."""
    incomplete_df = (
        trace_pagination(attempts_df, config)
        .groupBy("pull_id")
        .agg(
            expr("min(page_offset) FILTER (WHERE attempt IS NULL)").alias("first"),
            expr("max_by(total, page_offset) FILTER (WHERE outcome = 'kept')").alias(
                "total"
            ),
        )
        .filter("first IS NOT NULL")
    )
    first_offset = col("first")
    prefetch_end = first_offset + (look_ahead - 1) * config.page_size
    last_offset = least(
        coalesce("total", lit(0)) - 1, lit(config.max_offset), prefetch_end
    )
    offsets = sequence(
        first_offset,
        greatest(first_offset, last_offset).cast("int"),
        lit(config.page_size),
    )
    return incomplete_df.select("pull_id", explode(offsets).alias("page_offset"))


def read_paged_api(
    pulls_df: DataFrame,
    config: PaginationConfig = PaginationConfig(),
    client: FeedClient = FeedClient(),
) -> DataFrame:
    """Paginate the feed for each ``pull_id`` and ``url``, and return all attempts with the ``api_pages`` schema.

    Pages are fetched in batches of parallel requests. Each batch is materialized before the stop conditions are
    checked, so downstream actions never repeat a request. Pages fetched past the end of a pull stay in the log
    but are ignored by ``trace_pagination``.
    """
    pulls_df = pulls_df.select("pull_id", "url")
    attempts_df = _request_pages(
        pulls_df.withColumn("page_offset", lit(0)), config, client
    )
    while not (
        pending_df := materialize(
            _get_pending_pages(attempts_df, config, client.look_ahead)
        )
    ).isEmpty():
        attempts_df = attempts_df.unionByName(
            _request_pages(pending_df.join(pulls_df, "pull_id"), config, client)
        )
    return attempts_df
