"""Vector search queries that retrieve report passages for questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from foliolake.models.standins import hashed_term_counts
from foliolake.operators.embedding import NORM_EPSILON, embed_text
from foliolake.operators.evidence import join_project_attributes
from foliolake.operators.retrieval import (
    format_passage_previews,
    filter_non_blank_questions,
    retrieve_top_k,
)
from foliolake.plans.indexing import report_chunks
from foliolake.plans.search_index import (
    build_search_index,
    build_topic_map,
    search_stored_index,
)
from foliolake.queries.reports import IS_FINITE_VECTOR_SQL, VECTOR_LENGTH_SQL
from foliolake.sources.inputs import read_input
from foliolake.sources.lakehouse import Lakehouse

FULL_VECTORS_SQL = f"""
SELECT *, embedding::DOUBLE[] AS vector, {VECTOR_LENGTH_SQL} AS norm FROM {{table}}
WHERE len(embedding) = 1024 AND {IS_FINITE_VECTOR_SQL}"""

SEARCH_INPUTS_SQL = rf"""
questions AS MATERIALIZED (
    {FULL_VECTORS_SQL.format(table="golden_questions")} AND regexp_matches(question, '[^\s\pZ\x0B\x85]')
), chunks AS MATERIALIZED ({FULL_VECTORS_SQL.format(table="chunk_vectors")})"""

HIT_RANK_SQL = "(row_number() OVER (PARTITION BY question_id ORDER BY hit.score DESC, chunk_id))::INT"


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_non_blank_questions(read_input(spark, data_dir, "golden_questions"))


RETRIEVE_TOP_CHUNKS_SQL = f"""
WITH {SEARCH_INPUTS_SQL}
SELECT question_id, {HIT_RANK_SQL} AS rank, hit.* FROM questions q, LATERAL (
    SELECT chunk_id, project_id, list_dot_product(q.vector, c.vector) / (q.norm * c.norm) AS score
    FROM chunks c WHERE q.norm * c.norm > 0 ORDER BY score DESC, chunk_id LIMIT 5) hit"""


def retrieve_top_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question using exact cosine similarity search over the full index."""
    return retrieve_top_k(
        _questions(spark, data_dir), read_input(spark, data_dir, "chunk_vectors")
    )


PASSAGE_PREVIEWS_SQL = f"""
WITH {SEARCH_INPUTS_SQL}
SELECT question_id, {HIT_RANK_SQL} AS rank, chunk_id, project_id, round(hit.score, 3) AS score,
       left(text, 400) || chr(8230) AS preview
FROM questions q, LATERAL (
    SELECT chunk_id, project_id, text, list_dot_product(q.vector, c.vector) / (q.norm + 1e-9) / (c.norm + 1e-9) AS score
    FROM chunks c ORDER BY score DESC, chunk_id LIMIT 10) hit"""


def passage_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten passages per question for the app, with a rounded score and a short preview."""
    index_df = read_input(spark, data_dir, "chunk_vectors")
    return format_passage_previews(
        retrieve_top_k(
            _questions(spark, data_dir),
            index_df,
            k=10,
            eps=NORM_EPSILON,
            with_text=True,
        )
    )


SECTOR_FILTERED_RETRIEVAL_SQL = f"""
WITH {SEARCH_INPUTS_SQL}
SELECT question_id, {HIT_RANK_SQL} AS rank, hit.* EXCLUDE (question_id) FROM (
    SELECT question_id, sector, chunk_id, project_id, region,
           list_dot_product(q.vector, c.vector) / (q.norm * c.norm) AS score
    FROM chunks c JOIN projects USING (project_id) JOIN questions q ON sector = primary_sector
    WHERE q.norm * c.norm > 0) hit
QUALIFY rank <= 5"""


def sector_filtered_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question, searching only reports of projects in the question's sector."""
    index_df = read_input(spark, data_dir, "chunk_vectors")
    projects_df = read_input(spark, data_dir, "projects")
    sectors_df = projects_df.selectExpr(
        "project_id", "region", "primary_sector AS sector"
    ).filter("sector IS NOT NULL")
    corpus_df = join_project_attributes(
        index_df, sectors_df, "inner", ["sector", "region"]
    )
    questions_df = (
        _questions(spark, data_dir)
        .filter("sector IS NOT NULL")
        .withColumn("sector", array("sector"))
    )
    hits_df = retrieve_top_k(
        questions_df,
        corpus_df,
        within="sector",
        carry=["sector", "project_id", "region"],
    )
    return hits_df.select(
        "question_id", "rank", "sector", "chunk_id", "project_id", "region", "score"
    )


def report_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the downloaded reports, embedding the question text and 800-character chunks with the same embedder."""
    chunks_df = embed_text(
        report_chunks(read_input(spark, data_dir, "report_files"), size=800),
        hashed_term_counts,
    )
    questions_df = embed_text(
        _questions(spark, data_dir), hashed_term_counts, "question"
    )
    return retrieve_top_k(questions_df, chunks_df).select(
        "question_id", "rank", "score", "chunk_id", "project_id"
    )


def approximate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the IVF index, then retrieve five approximate nearest neighbors per question."""
    lake = Lakehouse.scratch(spark)
    build_search_index(lake, read_input(spark, data_dir, "chunk_vectors"))
    return search_stored_index(lake, _questions(spark, data_dir)).drop("project_id")


def vector_index_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the chunks into 32 clusters by similarity and return each chunk's distance to its cluster centroid."""
    return build_topic_map(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "chunk_vectors")
    )
