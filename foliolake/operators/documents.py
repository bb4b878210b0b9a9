"""Download report files from search hits, extract their text and split it into chunks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    arrow_udf,
    ceil,
    col,
    concat,
    desc,
    explode,
    format_string,
    inline,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from foliolake.functions.json_text import get_field_as_text
from foliolake.functions.text import character_windows, collapse_whitespace, window_step
from foliolake.operators.joins import lookup_join
from foliolake.operators.paging import DOCUMENT_FEED, explode_records
from foliolake.operators.ranking import deduplicate
from foliolake.runtime import materialize_unless_small, materialize

CHUNK_SIZE = 1500
CHUNK_OVERLAP = 200
SUCCEEDED = "http_status = 200 AND content IS NOT NULL"
# A sentence boundary is a space directly after one of these punctuation marks.
SENTENCE_BREAK_PATTERN = r"(?<=[.?!]) "

# Takes distinct ``pdfurl`` rows and returns at most one ``pdfurl``, ``content`` and ``n_bytes`` row for each.
FileSource = Callable[[DataFrame], DataFrame]
# Converts a file's bytes to an array of page texts, or to null if the file is unreadable.
Extractor = Callable[[Column], Column]


def list_documents(pages: DataFrame) -> DataFrame:
    """Return each document's latest search hit that has both a file URL and a project ID."""
    record = col("record")
    hits = explode_records(
        pages.filter(col("feed") == DOCUMENT_FEED), DOCUMENT_FEED
    ).select(
        col("record_key").alias("doc_id"),
        get_field_as_text(record, "projectid").alias("project_id"),
        get_field_as_text(record, "docdt").alias("doc_date"),
        get_field_as_text(record, "pdfurl").alias("pdfurl"),
        "fetched_at",
        "request_id",
    )
    valid_hits = hits.filter("pdfurl != '' AND project_id != 'unknown'")
    return deduplicate(
        valid_hits, ["doc_id"], [desc("fetched_at"), desc("request_id")]
    ).drop("fetched_at", "request_id")


def fetch_documents(listing: DataFrame, source: FileSource) -> DataFrame:
    """Fetch the file for each listed document, requesting each URL once. ``outcome`` is ``saved`` or ``failed``."""
    listing = materialize(listing)
    files = source(listing.select("pdfurl").distinct())
    is_saved = col("n_bytes").isNotNull()
    return lookup_join(listing, files, ["pdfurl"], spread_by="doc_id").withColumns(
        {
            "outcome": when(is_saved, "saved").otherwise("failed"),
            "file_name": when(
                is_saved, format_string("%s_%s.pdf", "project_id", "doc_id")
            ),
        }
    )


def get_latest_versions(attempts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return ``key``, ``fetched_at`` and ``file_id`` of the latest successful download per key, even if unreadable."""
    succeeded = attempts.filter(SUCCEEDED).select(key, "fetched_at", "file_id")
    return deduplicate(succeeded, [key], [desc("fetched_at"), desc("file_id")])


def get_downloads_for_versions(attempts: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the full download rows for ``versions``. File content isn't shuffled if ``versions`` can be broadcast."""
    return (
        attempts.filter(SUCCEEDED)
        .join(materialize_unless_small(versions), versions.columns, "semi")
        .select(attempts.columns)
    )


def get_latest_downloads(attempts: DataFrame) -> DataFrame:
    """Return each document's latest successful download. File content is excluded from the ranking step."""
    return get_downloads_for_versions(attempts, get_latest_versions(attempts))


def filter_newer_versions(downloads: DataFrame, known_versions: DataFrame) -> DataFrame:
    """Keep the ``downloads`` (one per document) that have no equal or newer version in ``known_versions``."""
    version = struct("fetched_at", "file_id")
    existing = known_versions.select(
        col("doc_id").alias("_doc_id"), version.alias("_held")
    )
    return downloads.join(
        existing, (col("doc_id") == col("_doc_id")) & (version <= col("_held")), "anti"
    )


def form_feed_pages(content: Column) -> Column:
    """Extract pages from UTF-8 text delimited by form feeds."""
    return split(try_validate_utf8(content.cast("string")), "\f")


def make_python_extractor(
    read_pages: Callable[[bytes], Sequence[str | None]],
) -> Extractor:
    """Wrap a bytes-to-pages function as an extractor UDF. If it raises, the file is treated as unreadable.

    An ``ImportError`` fails the job instead, since it indicates a missing executor dependency rather than a bad file.
    """

    def try_read_pages(content: bytes | None) -> list[str] | None:
        if content is None:
            return None
        try:
            # Parsers can emit lone surrogates, which are invalid in Spark strings.
            return [
                (page or "").encode(errors="replace").decode()
                for page in read_pages(content)
            ]
        except ImportError:
            raise
        except Exception:
            return None

    def extract(contents):
        return pa.array(
            [try_read_pages(content.as_py()) for content in contents],
            pa.list_(pa.string()),
        )

    return arrow_udf(extract, "array<string>")


def normalize_whitespace(df: DataFrame, column: str = "text") -> DataFrame:
    """Collapse each run of Unicode whitespace in ``column`` to a single space and trim the result."""
    return df.withColumn(column, collapse_whitespace(col(column)))


def extract_text(files: DataFrame, extractor: Extractor = form_feed_pages) -> DataFrame:
    """Replace ``content`` with whitespace-normalized ``text``, adding ``n_pages``, ``n_chars`` and ``outcome``.

    The outcome is ``not_downloaded`` if the content is null, otherwise ``unreadable``, ``empty`` or ``ok``.
    """
    with_pages = files.withColumn("_pages", extractor(col("content")))
    with_text = with_pages.withColumns(
        {"n_pages": array_size("_pages"), "text": array_join("_pages", "\n")}
    )
    outcome = (
        when(col("content").isNull(), "not_downloaded")
        .when(col("text").isNull(), "unreadable")
        .when(col("text") == "", "empty")
        .otherwise("ok")
    )
    with_outcome = normalize_whitespace(with_text).withColumns(
        {"n_chars": F.length("text"), "outcome": outcome}
    )
    return with_outcome.drop("content", "_pages")


def chunk_text(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split each document's ``text`` into overlapping chunks, with a ``chunk_id`` of ``<doc_id>_<number>``.

    Other columns are copied to every chunk. Documents without text produce no rows.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    exploded = posexplode(character_windows(col("text"), size, overlap)).alias(
        "_number", "text"
    )
    chunks = documents.select(*other_columns, exploded)
    chunk_id = concat("doc_id", lit("_"), col("_number").cast("string"))
    return chunks.select(*other_columns, chunk_id.alias("chunk_id"), "text")


def extract_doc_id(chunk_id: Column) -> Column:
    """Extract the document ID: the chunk ID up to its last underscore, or the whole ID if it has none."""
    return regexp_replace(chunk_id, r"_[^_]*\z", "")


def compare_chunk_sizes(
    documents: DataFrame, sizes: Sequence[int], overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Count chunks, stored characters, sentences and split sentences per document and chunk size.

    A sentence is split if no chunk fully contains it. All metrics are derived from text and sentence lengths,
    without building the chunks.
    """
    for size in sizes:
        window_step(size, overlap)
    lengths = transform(
        split("text", SENTENCE_BREAK_PATTERN), lambda sentence: F.length(sentence)
    )
    # The generator blocks pushdown of the filter below, which would otherwise run text extraction twice.
    doc_lengths = documents.select(
        "doc_id",
        inline(
            array(
                struct(
                    F.length("text").alias("n_chars"), lengths.alias("sentence_lengths")
                )
            )
        ),
    )
    size, n_chars, zero = col("chunk_size"), col("n_chars"), lit(0).cast("bigint")
    step = size - overlap

    def accumulate_splits(acc: Column, length: Column) -> Column:
        # Only check the last chunk that starts at or before the sentence, since it extends furthest.
        is_split = acc["start"] % step + length > size
        return struct(
            (acc["start"] + length + 1).alias("start"),
            (acc["cut"] + is_split.cast("int")).alias("cut"),
        )

    chunk_starts = sequence(lit(0), n_chars - 1, step)
    stored_chars = aggregate(
        chunk_starts, zero, lambda total, start: total + least(size, n_chars - start)
    )
    split_stats = aggregate(
        "sentence_lengths",
        struct(zero.alias("start"), zero.alias("cut")),
        accumulate_splits,
    )
    return (
        doc_lengths.filter(n_chars > 0)
        .withColumn("chunk_size", explode(lit(list(sizes))))
        .select(
            "doc_id",
            "chunk_size",
            ceil(n_chars / step).alias("n_chunks"),
            stored_chars.alias("stored_chars"),
            F.size("sentence_lengths").cast("bigint").alias("n_sentences"),
            split_stats["cut"].alias("n_cut"),
        )
    )
