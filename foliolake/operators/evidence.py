"""Join report chunks to projects, measure report coverage and validate citations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from foliolake.functions.numbers import sum_or_zero
from foliolake.operators.features import CLASS_NAMES
from foliolake.operators.joins import lookup_join
from foliolake.operators.portfolio import GOLD_KEYS
from foliolake.runtime import can_broadcast, repartition_if_small, materialize

PROJECT_ATTRIBUTES = ("country", "region", "primary_sector", "status", "commitment_usd")
# Matches a project id in free text: P followed by six or more digits, not part of a longer word or number.
CITATION_PATTERN = r"P(?<![A-Za-z0-9]P)[0-9]{6,}+(?![A-Za-z])"


def join_project_attributes(
    chunks: DataFrame,
    projects: DataFrame,
    how: str = "left",
    attributes: Sequence[str] = PROJECT_ATTRIBUTES,
) -> DataFrame:
    """Join project ``attributes`` to chunks or search hits. ``linked`` flags rows with a matching project."""
    lookup = projects.select("project_id", lit(True).alias("linked"), *attributes)
    if not can_broadcast(lookup):
        # Most projects have no report. Without them the lookup may fit a broadcast, avoiding a shuffle of the chunks.
        lookup = materialize(
            lookup.join(chunks.select("project_id").distinct(), "project_id", "semi")
        )
    joined = lookup_join(chunks, lookup, ["project_id"], spread_by="chunk_id", how=how)
    return joined.select(
        *chunks.columns, col("linked").isNotNull().alias("linked"), *attributes
    )


def compute_report_coverage(projects: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the count, share and total commitment of closed projects with report chunks, by region and sector."""
    chunk_counts = chunks.groupBy("project_id").agg(count("*").alias("chunks"))
    closed_projects = projects.filter(col("status") == CLASS_NAMES[1]).join(
        chunk_counts, "project_id", "left"
    )
    return closed_projects.groupBy(*GOLD_KEYS).agg(
        count("*").alias("n_projects"),
        count("chunks").alias("n_covered"),
        sum_or_zero("chunks").alias("n_chunks"),
        (count("chunks") / count("*")).alias("coverage"),
        sum_or_zero(when(col("chunks") > 0, col("commitment_usd"))).alias(
            "covered_commitment_usd"
        ),
    )


def check_citations(
    answers: DataFrame, chunks: DataFrame, key: str, column: str = "answer"
) -> DataFrame:
    """Return each answer's cited project ids, the cited ids with no matching chunk, and a verdict."""
    text = col(column)
    project_id = col("project_id")
    citations = repartition_if_small(answers.select(key, column)).select(
        key,
        text.isNotNull().alias("answered"),
        explode_outer(
            array_distinct(regexp_extract_all(text, lit(CITATION_PATTERN), 0))
        ).alias("project_id"),
    )
    indexed_ids = (
        chunks.select("project_id").distinct().withColumn("indexed", lit(True))
    )
    if not can_broadcast(indexed_ids):
        # Materialize to get accurate size statistics for the ids and avoid rescanning the answers for hot keys.
        indexed_ids = materialize(indexed_ids)
        citations = materialize(citations)
    citations_by_answer = (
        lookup_join(citations, indexed_ids, ["project_id"], spread_by=key)
        .groupBy(key, "answered")
        .agg(
            sort_array(collect_list(project_id)).alias("cited"),
            sort_array(collect_list(when(col("indexed").isNull(), project_id))).alias(
                "unsupported"
            ),
        )
    )
    verdict = (
        when(~col("answered"), "no_answer")
        .when(size("cited") == 0, "uncited")
        .when(size("unsupported") > 0, "unsupported")
        .otherwise("supported")
    )
    return citations_by_answer.select(
        key, "cited", "unsupported", verdict.alias("verdict")
    )
