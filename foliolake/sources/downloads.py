"""Report file sources: replay from a download log, or live download over HTTP."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length
from pyspark.sql.pandas.types import from_arrow_schema

from foliolake.models.signatures import describe_failure
from foliolake.operators.documents import (
    FileSource,
    get_downloads_for_versions,
    get_latest_versions,
)
from foliolake.runtime import materialize
from foliolake.sources.http import Fetch, http_get

DOWNLOAD_SCHEMA = pa.schema(
    {
        "pdfurl": pa.string(),
        "content": pa.binary(),
        "n_bytes": pa.int64(),
        "error": pa.string(),
    }
)


def make_replay_source(attempts_df: DataFrame) -> FileSource:
    """Build a source that replays each URL's latest successful download from a log with the ``report_files`` schema."""
    # Compute sizes before the join so Spark can prune the content column when only sizes are selected.
    sized_df = attempts_df.withColumn("n_bytes", length("content").cast("bigint"))

    def replay_downloads(urls_df: DataFrame) -> DataFrame:
        versions_df = get_latest_versions(attempts_df, "pdfurl").join(
            urls_df, "pdfurl", "semi"
        )
        return get_downloads_for_versions(sized_df, versions_df).select(
            "pdfurl", "content", "n_bytes"
        )

    return replay_downloads


def make_http_source(
    fetch: Fetch = http_get, connections: int = 16, timeout: float = 90
) -> FileSource:
    """Build a source that downloads each URL once, across ``connections`` tasks.

    A failed download produces a row with an ``error`` and null content.
    """

    def download_url(url: str) -> dict:
        try:
            status, content = fetch(url, timeout)
        except Exception as error:
            return {"error": describe_failure(error)}
        return (
            {"content": content, "n_bytes": len(content)}
            if status == 200
            else {"error": f"status {status}"}
        )

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for url in batch["pdfurl"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{"pdfurl": url, **download_url(url)}], DOWNLOAD_SCHEMA
                )

    return lambda df: materialize(
        df.repartition(connections).mapInArrow(
            download, from_arrow_schema(DOWNLOAD_SCHEMA)
        )
    )
