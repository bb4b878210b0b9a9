"""Build and update the vector index of report chunks."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, length, lit, regexp_replace

from foliolake.functions.vectors import EMBEDDING_WIDTH, vector_state
from foliolake.models.signatures import Embedder
from foliolake.operators.documents import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    Extractor,
    chunk_text,
    extract_doc_id,
    get_downloads_for_versions,
    extract_text,
    fetch_documents,
    form_feed_pages,
    list_documents,
    filter_newer_versions,
    get_latest_downloads,
    get_latest_versions,
)
from foliolake.operators.embedding import embed_text
from foliolake.operators.paging import trace_pagination
from foliolake.plans.catalog import needs_build
from foliolake.plans.merging import merge_into
from foliolake.runtime import in_parallel, repartition_if_small, materialize
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse
from foliolake.sources.origins import ReportSource

log = logging.getLogger(__name__)

METADATA_COLUMNS = ("doc_id", "project_id", "doc_date", "file_name", "n_bytes")
CHUNK_COLUMNS = ("doc_id", "project_id", "chunk_id", "text")
EDITION_COLUMNS = ("doc_id", "fetched_at", "file_id", "outcome")


def outcome_count_metrics(*outcomes: str) -> dict[str, Column]:
    """Build table history metrics that count the rows with each of the given outcomes."""
    return {outcome: count_if(col("outcome") == outcome) for outcome in outcomes}


def _fetch_reports(lake: Lakehouse, source: ReportSource) -> DataFrame:
    """Fetch every listed report. For a live search, also store each attempted page and the stop reason."""
    pages = source.document_pages(lake.spark)
    if source.is_live:
        page_trace = trace_pagination(pages, source.search_rules).drop("record_ids")
        truncated_count = count_if(col("stop_reason").isin("dead", "limit"))
        lake.write(
            tables.SEARCH_PAGES,
            page_trace,
            {"dead": count("error"), "cut_short": truncated_count},
        )
        if (metrics := lake.metrics(tables.SEARCH_PAGES))["dead"] or metrics[
            "cut_short"
        ]:
            log.warning("The report search is incomplete; see %s", tables.SEARCH_PAGES)
    return fetch_documents(list_documents(pages), source.report_files(lake.spark))


def record_downloads(lake: Lakehouse, source: ReportSource) -> DataFrame:
    """Download the listed reports to the file area, overwrite the metadata of saved files, and return all outcomes.

    Each metadata row's ``path`` points to the Parquet file that holds the raw bytes for its ``doc_id``.
    """
    files = lake.write(
        tables.REPORT_FILES,
        _fetch_reports(lake, source),
        outcome_count_metrics("failed"),
    )
    file_path = col("_metadata.file_path").alias("path")
    metadata = files.filter("outcome = 'saved'").select(*METADATA_COLUMNS, file_path)
    lake.write(tables.REPORT_METADATA, metadata, progress={"run": lake.run_id or ""})
    return files.drop("content")


def read_stored_reports(metadata: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``project_id`` and ``content`` for the files referenced by ``metadata``."""
    # Each download run writes all its Parquet files to one folder, so this collect is small.
    folders = (
        metadata.select(regexp_replace("path", "/[^/]*$", "")).distinct().collect()
    )
    reader = metadata.sparkSession.read.schema("doc_id string, content binary")
    contents = reader.parquet(*(unquote(folder) for (folder,) in folders))
    files = contents.select("*", col("_metadata.file_path").alias("path"))
    return files.join(metadata, ["path", "doc_id"]).select(
        "doc_id", "project_id", "content"
    )


def report_chunks(
    attempts: DataFrame,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    extractor: Extractor = form_feed_pages,
) -> DataFrame:
    """Chunk each document's latest download, with no fallback to an older one if it is unreadable."""
    texts = extract_text(
        repartition_if_small(get_latest_downloads(attempts)), extractor
    )
    return chunk_text(texts.select("doc_id", "project_id", "text"), size, overlap)


def _model_name(embedder: Embedder) -> str:
    return getattr(embedder, "name", "")


def validate_index_model(lake: Lakehouse, embedder: Embedder) -> None:
    """Raise if a named model differs from the one that built the index, as their embeddings are not comparable."""
    index_model = lake.progress(tables.INDEX).get("embedder")
    requested_model = _model_name(embedder)
    if index_model and requested_model and index_model != requested_model:
        raise ValueError(
            f"The index was embedded by {index_model}, not by {requested_model}; rebuild it to change the model"
        )


def _raise_if_all_failed(metrics: Mapping[str, int]) -> None:
    if metrics["failed"] == metrics["rows"] > 0:
        raise ConnectionError(
            "Every call to the embedding model failed, so the index stays as it was"
        )


def _missing_vector_metrics() -> dict[str, Column]:
    return {"missing_vectors": count_if(col("embedding").isNull())}


def reembed_index(lake: Lakehouse, chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed ``chunks``, overwrite the index and record the model name with it.

    A failed call yields a null embedding and an ``error``. If every call fails, the job raises and commits nothing.
    """
    embedded = embed_text(chunks.select("chunk_id", "project_id", "text"), embedder)
    metrics = {"failed": count("error"), **_missing_vector_metrics()}
    progress = {"embedder": _model_name(embedder)}
    return lake.write(
        tables.INDEX, embedded, metrics, progress, check=_raise_if_all_failed
    )


def repair_index(
    lake: Lakehouse, embedder: Embedder, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Re-embed only the chunks with missing or invalid embeddings, e.g. after a failed call, and return the index.

    The repaired chunks are also written to a separate table, where ``fault`` records why the old embedding was invalid.
    """
    validate_index_model(lake, embedder)
    index = lake.read(tables.INDEX)
    classified = index.withColumn("fault", vector_state(col("embedding"), width))
    # Materialize first so that the few invalid chunks are embedded in full batches across all cores.
    invalid_chunks = materialize(classified.filter("fault != 'ok'").drop("embedding"))
    repairs = lake.write(
        tables.INDEX_REPAIRS,
        embed_text(invalid_chunks, embedder),
        {"failed": count("error")},
    )
    return merge_into(
        lake,
        tables.INDEX,
        repairs.select(index.columns),
        ["chunk_id"],
        metrics=_missing_vector_metrics(),
    )


def _index_files(
    lake: Lakehouse,
    files: DataFrame,
    embedder: Embedder,
    extractor: Extractor,
    size: int,
    overlap: int,
) -> DataFrame:
    files_with_size = files.select(
        "doc_id",
        "project_id",
        "content",
        length("content").cast("bigint").alias("n_bytes"),
    )
    # Materialize before writing, as concurrent jobs populating the same cache would extract the files twice.
    texts = materialize(extract_text(repartition_if_small(files_with_size), extractor))
    chunks = chunk_text(texts, size, overlap).select(*CHUNK_COLUMNS)
    write_jobs = [
        lambda: lake.write(tables.CHUNKS, chunks),
        lambda: lake.write(
            tables.EXTRACTIONS,
            texts.drop("text"),
            outcome_count_metrics("unreadable", "empty"),
        ),
    ]
    in_parallel(lake.spark, write_jobs)
    return reembed_index(lake, chunks, embedder)


def index_stored_reports(
    lake: Lakehouse,
    embedder: Embedder,
    extractor: Extractor = form_feed_pages,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Rebuild the chunks and the index from the files in the metadata table, without searching or downloading.

    The length and extraction outcome of every file are recorded.
    """
    return _index_files(
        lake,
        read_stored_reports(lake.read(tables.REPORT_METADATA)),
        embedder,
        extractor,
        size,
        overlap,
    )


def build_report_index(
    lake: Lakehouse,
    source: ReportSource,
    embedder: Embedder,
    extractor: Extractor = form_feed_pages,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    force: bool = False,
) -> DataFrame:
    """Download, extract, chunk and embed the reports listed by ``source``, and return the index.

    Skipped if the index has rows, unless ``force`` is set. The index is written last, so an interrupted build is
    rerun; a retry with the same run ID reuses the downloads. Failed downloads and unreadable files are recorded
    with that outcome in their stage's table.
    """
    if not needs_build(lake, tables.INDEX, force):
        return lake.read(tables.INDEX)
    if (
        not lake.run_id
        or lake.progress(tables.REPORT_METADATA).get("run") != lake.run_id
    ):
        record_downloads(lake, source)
    saved_files = lake.read(tables.REPORT_FILES).filter("outcome = 'saved'")
    return _index_files(lake, saved_files, embedder, extractor, size, overlap)


def get_unprocessed_downloads(
    lake: Lakehouse, attempts: DataFrame, versions_table: str
) -> DataFrame:
    """Return each document's latest download, unless ``versions_table`` already has that version or a newer one."""
    versions = get_latest_versions(attempts)
    if lake.exists(versions_table):
        versions = filter_newer_versions(versions, lake.read(versions_table))
    return repartition_if_small(get_downloads_for_versions(attempts, versions))


def sync_index(
    lake: Lakehouse,
    attempts: DataFrame,
    embedder: Embedder,
    extractor: Extractor = form_feed_pages,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Incrementally update the index with new and revised reports, and return it.

    Only versions not processed by an earlier sync are extracted and embedded. A document's new chunks replace
    all its old ones; an unreadable or empty version leaves the index unchanged. If a model call fails, the document
    keeps its old chunks and is retried on the next sync, and the error is recorded in the changes table. The table
    history counts the chunks added, replaced, removed and ``postponed``.
    """
    validate_index_model(lake, embedder)
    index = lake.read(tables.INDEX)
    texts = materialize(
        extract_text(
            get_unprocessed_downloads(lake, attempts, tables.INDEXED_VERSIONS),
            extractor,
        )
    )
    chunks = chunk_text(texts, size, overlap).select(*CHUNK_COLUMNS)
    updated_docs = texts.filter("outcome = 'ok'").select("doc_id")
    doc_id = extract_doc_id(col("chunk_id")).alias("doc_id")
    superseded = materialize(
        index.select("chunk_id", doc_id).join(updated_docs, "doc_id", "semi")
    )
    classified = chunks.join(
        superseded.select("chunk_id", lit("replaced").alias("change")),
        "chunk_id",
        "left",
    )
    embedded = embed_text(classified.fillna({"change": "added"}), embedder)
    changes = lake.write(tables.INDEX_CHANGES, embedded, {"failed": count("error")})
    change_metrics = lake.metrics(tables.INDEX_CHANGES)

    failed_docs = changes.filter("error IS NOT NULL").select("doc_id").distinct()
    upserts = changes.join(failed_docs, "doc_id", "anti")
    stale_chunks = superseded.join(failed_docs, "doc_id", "anti").select(
        lit("superseded").alias("change")
    )
    counts = Counter(
        dict(
            upserts.select("change")
            .union(stale_chunks)
            .groupBy("change")
            .count()
            .collect()
        )
    )
    metrics = {
        "added": counts["added"],
        "replaced": counts["replaced"],
        "removed": counts["superseded"] - counts["replaced"],
        "failed": change_metrics["failed"],
        "postponed": change_metrics["rows"] - counts["added"] - counts["replaced"],
        **_missing_vector_metrics(),
    }
    synced_index = merge_into(
        lake, tables.INDEX, upserts.select(index.columns), [doc_id], metrics=metrics
    )
    merge_into(
        lake,
        tables.INDEXED_VERSIONS,
        texts.select(*EDITION_COLUMNS).join(failed_docs, "doc_id", "anti"),
        ["doc_id"],
    )
    return synced_index
