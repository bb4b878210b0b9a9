"""Queries for report text extraction, chunking and embedding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from foliolake.functions.vectors import vector_state
from foliolake.models.configured import configured_embedder
from foliolake.models.standins import hashed_term_counts
from foliolake.operators.documents import (
    compare_chunk_sizes,
    extract_doc_id,
    extract_text,
    get_latest_downloads,
)
from foliolake.operators.embedding import (
    embed_text,
    preview_embedding_dims,
    summarize_embedding_health,
    l2_normalize,
)
from foliolake.operators.retrieval import filter_non_blank_questions
from foliolake.plans import indexing
from foliolake.queries.ingest import PAGE_ENTRIES_SQL
from foliolake.runtime import repartition_if_small
from foliolake.sources import tables
from foliolake.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from foliolake.sources.lakehouse import Lakehouse
from foliolake.sources.origins import ReportSource

COLLAPSED_TEXT_SQL = r"trim(regexp_replace(try(decode(content)), '[\s\pZ\x0B\x1C-\x1F\x85]+', ' ', 'g'), ' ')"

NEWEST_DOWNLOADS_SQL = """
SELECT * FROM report_files WHERE http_status = 200 AND content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC, file_id DESC) = 1"""

CHUNKED_FILES_SQL = f"""
SELECT doc_id, project_id, doc_id || '_' || (start // 1300) AS chunk_id, substr(whole, start + 1, 1500) AS text, file_id
FROM (SELECT *, unnest(range(0, length(whole), 1300)) AS start
      FROM (SELECT doc_id, project_id, file_id, {COLLAPSED_TEXT_SQL} AS whole FROM files))"""

NEWEST_CHUNKS_SQL = (
    f"WITH files AS ({NEWEST_DOWNLOADS_SQL.format(key='doc_id')}) {CHUNKED_FILES_SQL}"
)

LISTED_FILES_SQL = f"""
SELECT hit.*, file_id, content FROM (
    SELECT record_key AS doc_id, (record ->> 'projectid') AS project_id, (record ->> 'docdt') AS doc_date,
           (record ->> 'pdfurl') AS pdfurl
    FROM ({PAGE_ENTRIES_SQL}) WHERE feed = 'documents' AND pdfurl <> '' AND project_id <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY fetched_at DESC, request_id DESC) = 1
) hit LEFT JOIN ({NEWEST_DOWNLOADS_SQL.format(key="pdfurl")}) USING (pdfurl)"""

REPORT_DOWNLOAD_METADATA_SQL = f"""
SELECT doc_id, project_id, doc_date, if(content IS NULL, 'failed', 'saved') AS outcome,
       if(content IS NULL, NULL, project_id || '_' || doc_id || '.pdf') AS file_name, octet_length(content) AS n_bytes
FROM ({LISTED_FILES_SQL})"""


def report_download_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the document search results, download each report once and record the outcome."""
    downloads_df = indexing.record_downloads(
        Lakehouse.scratch(spark), ReportSource(data_dir)
    )
    return downloads_df.select(
        "doc_id", "project_id", "doc_date", "outcome", "file_name", "n_bytes"
    )


REPORT_TEXT_EXTRACTION_SQL = f"""
SELECT file_id, CASE WHEN content IS NULL THEN 'not_downloaded' WHEN text IS NULL THEN 'unreadable'
                     WHEN text = '' THEN 'empty' ELSE 'ok' END AS outcome,
       len(string_split(try(decode(content)), chr(12)))::INT AS n_pages, length(text)::INT AS n_chars, text
FROM (SELECT *, {COLLAPSED_TEXT_SQL} AS text
      FROM (SELECT file_id, if(http_status = 200, content, NULL) AS content FROM report_files))"""


def report_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitespace-normalized text of each download attempt, or the failure reason if there is no text."""
    attempts_df = read_input(spark, data_dir, "report_files")
    files_df = attempts_df.select(
        "file_id", when(col("http_status") == 200, col("content")).alias("content")
    )
    return extract_text(repartition_if_small(files_df)).select(
        "file_id", "outcome", "n_pages", "n_chars", "text"
    )


REPORT_CHUNKING_SQL = f"SELECT * EXCLUDE (file_id) FROM ({NEWEST_CHUNKS_SQL})"


def report_chunking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latest version of each report into overlapping chunks and write them to the chunks table."""
    chunks_df = indexing.report_chunks(read_input(spark, data_dir, "report_files"))
    return Lakehouse.scratch(spark).write(tables.CHUNKS, chunks_df)


CHUNK_SIZE_COMPARISON_SQL = rf"""
WITH texts AS (
    SELECT doc_id, {COLLAPSED_TEXT_SQL} AS text FROM ({NEWEST_DOWNLOADS_SQL.format(key="doc_id")}) WHERE text <> ''
), windows AS (
    SELECT *, least(start + chunk_size, n_chars) AS stop FROM (
        SELECT *, unnest(range(0, n_chars, chunk_size - 200)) AS start
        FROM (SELECT doc_id, length(text) AS n_chars, unnest([1500, 800]) AS chunk_size FROM texts))
), sentences AS (
    SELECT doc_id, size, sum(size + 1) OVER (PARTITION BY doc_id ORDER BY place) - 1 AS stop FROM (
        SELECT doc_id, length(unnest(parts)) AS size, generate_subscripts(parts, 1) AS place FROM (
            SELECT doc_id, string_split(regexp_replace(text, '([.?!]) ', '\1' || chr(10), 'g'), chr(10)) AS parts
            FROM texts))
), sizes AS (
    SELECT doc_id, chunk_size, count(*) AS n_chunks, sum(stop - start)::BIGINT AS stored_chars FROM windows GROUP BY ALL
)
SELECT z.*, count(*) AS n_sentences, count(*) FILTER (NOT EXISTS (
           FROM windows w WHERE w.doc_id = z.doc_id AND w.chunk_size = z.chunk_size
           AND w.start <= s.stop - s.size AND s.stop <= w.stop)) AS n_cut
FROM sizes z JOIN sentences s ON s.doc_id = z.doc_id GROUP BY z.doc_id, z.chunk_size, z.n_chunks, z.stored_chars"""


def chunk_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare chunk sizes of 1,500 and 800 by index size and the number of sentences split across chunks."""
    texts_df = extract_text(
        repartition_if_small(
            get_latest_downloads(read_input(spark, data_dir, "report_files"))
        )
    )
    return compare_chunk_sizes(texts_df, [1500, 800])


def _vector_sum() -> Column:
    return expr(
        "aggregate(array_remove(embedding, 0F), 0D, (total, value) -> total + value)"
    ).alias("vector_sum")


REPORT_INDEX_BUILD_SQL = f"""
SELECT chunk_id, project_id, text, 1024 AS dims, len(regexp_extract_all(text, '[A-Za-z0-9]+'))::DOUBLE AS vector_sum
FROM (WITH files AS ({LISTED_FILES_SQL}) {CHUNKED_FILES_SQL})"""


def report_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report index from the search results with the stub embedder and summarize each embedding."""
    index_df = indexing.build_report_index(
        Lakehouse.scratch(spark), ReportSource(data_dir), hashed_term_counts
    )
    return index_df.select(
        "chunk_id",
        "project_id",
        "text",
        array_size("embedding").alias("dims"),
        _vector_sum(),
    )


STORED_REPORT_REINDEX_SQL = f"""
SELECT doc_id, project_id, n_bytes,
       CASE WHEN whole IS NULL THEN 'unreadable' WHEN whole = '' THEN 'empty' ELSE 'ok' END AS outcome,
       [doc_id || '_' || number FOR number IN range(len(chunk_texts))] AS chunk_ids, chunk_texts,
       coalesce(list_sum([len(regexp_extract_all(t, '[A-Za-z0-9]+')) FOR t IN chunk_texts]), 0)::DOUBLE AS vector_sum
FROM (SELECT *, [substr(whole, s + 1, 800) FOR s IN range(0, coalesce(length(whole), 0), 600)] AS chunk_texts
      FROM (SELECT doc_id, project_id, octet_length(content) AS n_bytes, {COLLAPSED_TEXT_SQL} AS whole
            FROM ({LISTED_FILES_SQL}) WHERE content IS NOT NULL))"""


def stored_report_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the reports, index them from the stored files alone with chunk size 800, and return one row per report."""
    lake = Lakehouse.scratch(spark)
    indexing.record_downloads(lake, ReportSource(data_dir))
    index_df = indexing.index_stored_reports(
        lake, hashed_term_counts, size=800, overlap=200
    )
    chunk_struct = struct(
        substring_index("chunk_id", "_", -1).cast("int"), "chunk_id", "text"
    ).alias("chunk")
    chunks_df = index_df.select(
        extract_doc_id(col("chunk_id")).alias("doc_id"), chunk_struct, _vector_sum()
    )
    chunks_by_doc_df = chunks_df.groupBy("doc_id").agg(
        sort_array(collect_list("chunk")).alias("chunks"),
        F.sum("vector_sum").alias("vector_sum"),
    )
    reports_df = lake.read(
        tables.EXTRACTIONS, ["doc_id", "project_id", "n_bytes", "outcome"]
    )
    return reports_df.join(chunks_by_doc_df, "doc_id", "left").select(
        *reports_df.columns,
        coalesce("chunks.chunk_id", array()).alias("chunk_ids"),
        coalesce("chunks.text", array()).alias("chunk_texts"),
        coalesce("vector_sum", lit(0.0)).alias("vector_sum"),
    )


def chunk_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed every chunk with the stub embedder, simulating a model change, and write the index."""
    chunks_df = read_input(spark, data_dir, "chunk_vectors")
    index_df = indexing.reembed_index(
        Lakehouse.scratch(spark), chunks_df, hashed_term_counts
    )
    return index_df.select(
        "chunk_id", "project_id", array_size("embedding").alias("dims"), "embedding"
    )


def hosted_chunk_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed all chunks and questions with the configured service and store them; ``model`` names the embedder used."""
    lake = Lakehouse.scratch(spark)
    embedder = configured_embedder(spark, offline=True)
    chunk_vectors_df = indexing.reembed_index(
        lake, read_input(spark, data_dir, "chunk_vectors"), embedder
    )
    questions_df = filter_non_blank_questions(
        read_input(spark, data_dir, "golden_questions")
    )
    question_vectors_df = lake.write(
        tables.QUESTION_VECTORS, embed_text(questions_df, embedder, "question")
    )
    embedding_exprs = ("array_size(embedding) AS dims", "embedding", "error")
    combined_df = chunk_vectors_df.selectExpr(
        "'chunk' AS kind", "chunk_id AS item_id", *embedding_exprs
    ).union(
        question_vectors_df.selectExpr(
            "'question'", "string(question_id)", *embedding_exprs
        )
    )
    return combined_df.withColumn("model", lit(embedder.name))


EMBEDDING_PREVIEW_SQL = """
SELECT chunk_id, len(embedding)::INT AS dims, text FROM chunk_vectors ORDER BY chunk_id LIMIT 3"""


def embedding_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three chunks by ID with their embedding dimensions, as a sanity check after an index build."""
    return preview_embedding_dims(read_input(spark, data_dir, "chunk_vectors"))


IS_FINITE_VECTOR_SQL = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)
VECTOR_LENGTH_SQL = (
    "sqrt(coalesce(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)), 0))"
)

VECTOR_STATE_SQL = f"""
CASE WHEN embedding IS NULL THEN 'missing' WHEN NOT {IS_FINITE_VECTOR_SQL} THEN 'not_finite'
     WHEN {VECTOR_LENGTH_SQL} = 0 THEN 'zero' WHEN len(embedding) <> 1024 THEN 'wrong_width' ELSE 'ok' END"""

EMBEDDING_WIDTH_CHECK_SQL = f"""
SELECT {VECTOR_STATE_SQL} AS state, len(embedding)::INT AS dims, count(*) AS n_chunks, min(chunk_id, 3) AS examples
FROM chunk_vectors GROUP BY ALL"""


def embedding_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored embeddings by dimension and validity to check the index before use."""
    return summarize_embedding_health(read_input(spark, data_dir, "chunk_vectors"))


VECTOR_NORMALIZE_SQL = f"""
SELECT chunk_id, norm, if(norm IS NULL, NULL, list_transform(embedding, lambda x: (x / (norm + 1e-9))::FLOAT)) AS unit
FROM (SELECT *, CASE WHEN {IS_FINITE_VECTOR_SQL} THEN {VECTOR_LENGTH_SQL} END AS norm FROM chunk_vectors)"""


def vector_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the stored embeddings so that the dot product equals cosine similarity."""
    return l2_normalize(
        read_input(spark, data_dir, "chunk_vectors").select("chunk_id", "embedding")
    )


def _create_lake_with_index(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    lake.register(
        tables.INDEX,
        input_path(data_dir, "chunk_vectors"),
        INPUT_SCHEMAS["chunk_vectors"],
    )
    return lake


INDEX_VECTOR_REPAIR_SQL = f"""
SELECT chunk_id, nullif({VECTOR_STATE_SQL}, 'ok') AS fault,
       if(fault IS NULL OR regexp_matches(text, '[A-Za-z0-9]'), 'ok', 'zero') AS state
FROM chunk_vectors"""


def index_vector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-embed chunks with invalid vectors and return each chunk's original ``fault`` and current ``state``."""
    lake = _create_lake_with_index(spark, data_dir)
    index_df = indexing.repair_index(lake, hashed_term_counts)
    states_df = index_df.select(
        "chunk_id", vector_state(col("embedding")).alias("state")
    )
    repairs_df = lake.read(tables.INDEX_REPAIRS, ["chunk_id", "fault"])
    return states_df.join(repairs_df, "chunk_id", "left").select(
        "chunk_id", "fault", "state"
    )


CHUNK_INDEX_SYNC_SQL = f"""
WITH fresh AS ({NEWEST_CHUNKS_SQL})
SELECT chunk_id, project_id, text, 1024 AS dims,
       if(chunk_id IN (SELECT chunk_id FROM chunk_vectors), 'replaced', 'added') AS change FROM fresh
UNION ALL SELECT chunk_id, project_id, text, len(embedding)::INT, 'kept' FROM chunk_vectors
WHERE regexp_replace(chunk_id, '_[^_]*$', '') NOT IN (SELECT doc_id FROM fresh)"""


def chunk_index_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the index with new and updated reports and return each indexed chunk with its change type."""
    lake = _create_lake_with_index(spark, data_dir)
    index_df = indexing.sync_index(
        lake, read_input(spark, data_dir, "report_files"), hashed_term_counts
    )
    chunks_df = index_df.select(
        "chunk_id", "project_id", "text", array_size("embedding").alias("dims")
    )
    changes_df = lake.read(tables.INDEX_CHANGES, ["chunk_id", "change"])
    return chunks_df.join(changes_df, "chunk_id", "left").fillna({"change": "kept"})
