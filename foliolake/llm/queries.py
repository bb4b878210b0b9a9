"""Queries that run each corpus operator on a full table and summarize the output as per-row metrics and hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from foliolake.llm.corpus import read_corpus
from foliolake.llm.decontamination import find_contamination
from foliolake.llm.html_extraction import extract_articles
from foliolake.llm.jaccard import SimilarityConfig, jaccard_components
from foliolake.llm.language import identify_languages, train_language_model
from foliolake.llm.packing import pack_pieces
from foliolake.llm.pii import find_pii, train_pii_tagger
from foliolake.llm.pii_examples import default_examples
from foliolake.llm.pii_patterns import PATTERN_KINDS
from foliolake.llm.quality import evaluate_quality
from foliolake.llm.substring_dedup import remove_duplicate_substrings
from foliolake.llm.tokenizing import tokenize_and_split, tokenizer_file
from foliolake.llm.toxicity import score_toxicity, train_toxicity_model

# The *_SQL constants are simple, unoptimized DuckDB reference implementations of the queries.
LOWERED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _format_spans(spans_col: str, *fields: str) -> Column:
    return array_join(
        transform(
            spans_col, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )


NEAR_DUPLICATE_COMPONENTS_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([w[i + 1 : i + 4] FOR i IN range(greatest(len(w) - 3, least(len(w), 1)))]) AS members
    FROM (SELECT doc_id, regexp_extract_all({LOWERED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents)
), shingles AS (
    SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, len(members) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have at least 85% Jaccard similarity."""
    return jaccard_components(
        read_corpus(spark, sf_dir), SimilarityConfig(shingle_words=4, percent=85)
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = tokenize_and_split(read_corpus(spark, sf_dir), tokenizer_file())
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents are ``held_out`` from training."""
    docs = read_corpus(spark, sf_dir).withColumn("held_out", _in_fold(1, 3))
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    spans = _format_spans("lang_spans", "lang", "start", "end").alias("spans")
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", spans)


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing site boilerplate."""
    return extract_articles(read_corpus(spark, sf_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of 400-byte substrings that repeat in the corpus."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus(spark, sf_dir), min_bytes=400, keep_first=False
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. One fifth of the documents are ``held_out`` from training."""
    docs = read_corpus(spark, sf_dir)
    held_out = _in_fold(0, 5)
    scored_df = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_corpus(spark, sf_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    spans = _format_spans("toxic_spans", "start", "end").alias("spans")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, spans
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(read_corpus(spark, sf_dir)).select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans and the number of pattern matches of each kind."""
    docs = read_corpus(spark, sf_dir)

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(docs, train_pii_tagger(default_examples(docs))).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        sha2(_format_spans("pattern_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("pii_spans", "kind", "start", "end").alias("spans"),
    )


LOWERED_WORDS_SQL = (
    rf"regexp_extract_all({LOWERED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_CONTAMINATION_SQL = f"""
WITH docs AS (
    SELECT doc_id, {LOWERED_WORDS_SQL} AS w FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, n,
           unnest([array_to_string(w[i + 1 : i + n], ' ') FOR i IN range(len(w) - n + 1)]) AS words
    FROM (SELECT item_id, {LOWERED_WORDS_SQL} AS w, least(len(w), 10) AS n FROM benchmark) WHERE n > 0
), runs AS (
    SELECT doc_id, unnest(range(len(w) - n + 1)) AS start,
           unnest([array_to_string(w[i + 1 : i + n], ' ') FOR i IN range(len(w) - n + 1)]) AS words
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + n)) AS place FROM runs JOIN windows USING (words)
)
SELECT doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with a benchmark item, and summarize the matched items."""
    contamination_df = find_contamination(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
