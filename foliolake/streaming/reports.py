"""Streaming jobs for downloaded reports and newly indexed chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery

from foliolake.functions.text import window_step
from foliolake.functions.vectors import EMBEDDING_WIDTH
from foliolake.operators.documents import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    Extractor,
    chunk_text,
    extract_text,
    form_feed_pages,
)
from foliolake.operators.ranking import top_n_per_group
from foliolake.operators.retrieval import (
    TOP_K,
    filter_non_blank_questions,
    retrieve_top_k,
)
from foliolake.plans.indexing import (
    CHUNK_COLUMNS,
    EDITION_COLUMNS,
    outcome_count_metrics,
    get_unprocessed_downloads,
)
from foliolake.plans.merging import merge_into
from foliolake.runtime import cached
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse, Progress
from foliolake.streaming.sink import start_stream, add_streaming_column


def stream_chunks(
    lake: Lakehouse,
    downloads: DataFrame,
    extractor: Extractor = form_feed_pages,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the chunks of each document's latest version, even if downloads arrive out of order.

    A second table tracks that version and its extraction outcome. It reports unreadable files and prevents an
    older file from being loaded even if the latest version produced no chunks.
    """
    window_step(size, overlap)
    add_streaming_column(lake, tables.CHUNKS, "file_id", "bigint")

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        with cached(
            extract_text(
                get_unprocessed_downloads(lake, batch_df, tables.CHUNKED_VERSIONS),
                extractor,
            )
        ) as texts:
            chunks = chunk_text(texts, size, overlap).select(*CHUNK_COLUMNS, "file_id")
            merge_into(lake, tables.CHUNKS, chunks, ["doc_id"], keys_from=texts)
            versions = texts.select(*EDITION_COLUMNS)
            metrics = outcome_count_metrics("unreadable")
            merge_into(
                lake,
                tables.CHUNKED_VERSIONS,
                versions,
                ["doc_id"],
                metrics=metrics,
                progress=progress,
            )

    return start_stream(lake, tables.CHUNKED_VERSIONS, downloads, write_batch, interval)


def stream_best_passages(
    lake: Lakehouse,
    questions: DataFrame,
    chunks: DataFrame,
    k: int = TOP_K,
    width: int = EMBEDDING_WIDTH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` chunks for each question in a static set. Only incoming chunks are scored."""

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        top_k_df = retrieve_top_k(
            filter_non_blank_questions(questions), batch_df, k, width=width
        )
        if lake.exists(tables.BEST_PASSAGES):
            candidates = (
                top_k_df.unionByName(lake.read(tables.BEST_PASSAGES))
                .drop("rank")
                .distinct()
            )
            top_k_df = top_n_per_group(
                candidates, ["question_id"], [desc("score"), "chunk_id"], k
            ).select(top_k_df.columns)
        lake.write(tables.BEST_PASSAGES, top_k_df, progress=progress)

    vectors = chunks.select("chunk_id", "project_id", "embedding")
    return start_stream(lake, tables.BEST_PASSAGES, vectors, write_batch, interval)
