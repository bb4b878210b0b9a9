"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import format_string, lit, xxhash64

from foliolake.operators.cleaning import to_silver
from foliolake.operators.documents import fetch_documents, list_documents
from foliolake.operators.paging import extract_accepted_records
from foliolake.plans.indexing import report_chunks
from foliolake.queries import (
    answers,
    audit,
    ingest,
    portfolio,
    projects,
    reports,
    search,
)
from foliolake.runtime import materialize
from foliolake.sources.downloads import make_replay_source
from foliolake.sources.inputs import read_input
from tests.support import data_dir, get_physical_plan, collect_tuples


@pytest.fixture
def plan(spark, set_option):
    set_option("spark.sql.maxMetadataStringLength", 2000)
    return lambda query: get_physical_plan(query(spark, data_dir("sf0.001")))


def silver_rows(spark, folder):
    return to_silver(read_input(spark, folder, "projects_raw"))


def chunk_rows(spark, folder):
    return report_chunks(read_input(spark, folder, "report_files"))


def listed_documents(spark, folder):
    return list_documents(read_input(spark, folder, "api_pages"))


def download_sizes(spark, folder):
    source = make_replay_source(read_input(spark, folder, "report_files"))
    return fetch_documents(
        list_documents(read_input(spark, folder, "api_pages")), source
    ).select("doc_id", "n_bytes")


@pytest.mark.parametrize(
    "query",
    [
        silver_rows,
        chunk_rows,
        audit.recent_queries_per_user,
        audit.recent_endpoint_usage,
        answers.evaluation_summary,
        search.retrieve_top_chunks,
        portfolio.top_sectors_per_region,
    ],
)
def test_partial_window_group_limit_runs_before_shuffle(plan, query):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        silver_rows,
        chunk_rows,
        ingest.api_pull_completeness,
        ingest.landing_schema_drift,
        answers.judge_verdict_parse,
        reports.chunk_size_comparison,
        reports.embedding_width_check,
    ],
)
def test_parsing_uses_no_python_udfs(plan, query):
    assert not re.search("Python|InArrow|InPandas", plan(query))


@pytest.mark.parametrize(
    "query",
    [projects.feature_rows],
)
def test_feature_rows_are_never_shuffled(plan, query):
    assert "Exchange" not in plan(query)


def test_predicate_pushdown_and_column_pruning(plan):
    assert re.search(
        r"PushedFilters: \[.*In\(status", plan(portfolio.completion_by_region)
    )
    assert "struct<region:string,status:string,commitment_usd:double>" in plan(
        portfolio.completion_by_region
    )
    access_plan = plan(audit.recent_access)
    assert (
        "TakeOrderedAndProject" in access_plan
        and "GreaterThan(event_time" in access_plan
    )
    assert "user_identity:struct<email:string>," in access_plan


def test_search_avoids_cross_join_and_scans_text_and_embeddings_separately(plan):
    previews_plan = plan(search.passage_previews)
    assert not re.search("Cartesian|NestedLoop", previews_plan)
    assert set(re.findall(r"ReadSchema: (\S+)", previews_plan)) == {
        "struct<chunk_id:string,text:string>",
        "struct<chunk_id:string,project_id:string,embedding:array<float>>",
    }


def test_file_size_is_computed_without_shuffling_content(plan):
    plan_above_projection = plan(download_sizes).partition("length(content")[0]
    assert "content#" not in plan_above_projection


def test_latest_download_window_excludes_file_content(spark):
    def iter_window_input_columns(node):
        if node.nodeName() == "Window":
            yield node.child().schema().fieldNames()
        for child in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            node.children()
        ):
            yield from iter_window_input_columns(child)

    [columns] = iter_window_input_columns(
        chunk_rows(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan()
    )
    assert list(columns) == ["doc_id", "fetched_at", "file_id"]


@pytest.mark.parametrize(
    "query", [chunk_rows, reports.report_text_extraction, reports.chunk_size_comparison]
)
def test_whitespace_is_collapsed_once(plan, query):
    assert plan(query).count("regexp_replace") == 1


@pytest.mark.parametrize(
    "query",
    [ingest.api_pull_completeness, ingest.landing_schema_drift, listed_documents],
)
def test_page_json_is_parsed_once(plan, query):
    assert plan(query).count("from_json") == 1


def test_uses_broadcast_anti_join_when_accepted_ids_exceed_broadcast_threshold(
    spark, set_option
):
    body_col = format_string('{"projects": {"P%d": {}}}', "id").alias("body")
    request_cols = [
        xxhash64("id").alias("request_id"),
        lit("projects").alias("feed"),
        lit(200).alias("http_status"),
    ]
    attempts_df = materialize(
        spark.range(0, 20_000, 1, 1).select("id", *request_cols, body_col)
    )
    trace_df = materialize(
        attempts_df.filter("id >= 7").select("request_id", lit("kept").alias("outcome"))
    )
    set_option("spark.sql.autoBroadcastJoinThreshold", 16_000)
    records_df = extract_accepted_records(attempts_df, trace_df)
    assert re.findall(r"(\w+Join) .*(Left\w+)", get_physical_plan(records_df)) == [
        ("BroadcastHashJoin", "LeftAnti")
    ]
    assert sorted(collect_tuples(records_df, "id", "record_key")) == [
        (i, f"P{i}") for i in range(7, 20_000)
    ]


def test_fetch_documents_does_not_reparse_search_pages(plan):
    assert "from_json" not in plan(download_sizes)
