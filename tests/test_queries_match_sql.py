"""Compare every query that has a SQL equivalent against DuckDB on the original, fuzzed and empty input tables."""

from __future__ import annotations

import math
import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foliolake.queries.weekly import weekly_refresh_run
from foliolake.sources.inputs import INPUT_SCHEMAS, input_path
from tests.support import iter_queries, assert_matches_sql, at, data_dir

# Per table, the nullable columns and the columns to skew by assigning one hot key to a third of the rows.
NULLABLE_COLUMNS = {
    "api_pages": "http_status body",
    "projects_raw": "id project_name countryname regionname sectorname status boardapprovaldate totalamt",
    "projects": "country region primary_sector lending_instrument status approval_date closing_date commitment_usd",
    "report_files": "project_id http_status content",
    "chunk_vectors": "project_id embedding",
    "golden_questions": "question reference sector embedding",
    "judge_replies": "graded_text reply",
    "run_timeline": "task_key run_name result_state period_end_time job_info",
    "query_history": "statement_text executed_by total_duration_ms execution_status",
    "audit_events": "user_identity action_name table_name operation_parameters source_tables",
    "endpoint_usage": "served_entity_id endpoint_name window_start_time status_code input_token_count",
    "billing_usage": "usage_metadata",
}
HOT_KEY_COLUMNS = {
    "projects_raw": "id",
    "projects": "country region commitment_usd",
    "report_files": "doc_id pdfurl",
    "chunk_vectors": "project_id embedding",
    "judge_replies": "question_id replied_at",
    "run_timeline": "job_id run_id",
    "query_history": "executed_by start_time",
    "audit_events": "user_identity table_name event_time",
    "endpoint_usage": "endpoint_name window_start_time",
    "billing_usage": "usage_metadata usage_date",
}
# Synthetic edge cases for each column type, some of them intentionally malformed.
EDGE_CASE_VALUES = {
    pa.string(): [
        "",
        " ",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH DIGIT ONE}",
        "a\0b",
        "'\"`\\",
        "a\nb",
        "%s{}",
        "a_b_",
    ],
    pa.timestamp("us", "UTC"): [
        at("1969-12-31T23:59:59.5"),
        at("2026-07-08T00:00:00.000001"),
        at("2199-01-01"),
    ],
    pa.date32(): [date.min, date(1582, 10, 10), date(1970, 1, 1), date.max],
    pa.float64(): [-0.0, 1e7, -5e6, 1e15, 1e-300],
    pa.list_(pa.field("element", pa.float32())): [
        [],
        [1.0] * 1025,
        *([value] * 1024 for value in (None, 3e38, -0.0, math.inf)),
    ],
    pa.binary(): [b"\f", b"\xef\xbb\xbfa", b"a\0b. c", b". . ! ?"],
}
UNIQUE_STRING_KEYS = {"projects": "project_id", "chunk_vectors": "chunk_id"}
TABLES_ALLOWING_DUPLICATES = (
    "projects_raw",
    "run_timeline",
    "audit_events",
    "endpoint_usage",
)
# In these logs, rows with the same id are always exact duplicates.
DEDUP_KEYS = {"audit_events": "event_id", "endpoint_usage": "call_id"}

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(query, sql, id=query.__name__)
        for query, sql in iter_queries()
        if sql
    ],
)


def fuzz_table(table_name, table, rng):
    """Inject edge cases, hot keys, extra nulls and duplicates into a table's rows and return them in random order."""
    rows = table.to_pylist()

    def inject_values(column, one_in_n, values):
        for row in rng.sample(rows, len(rows) // one_in_n):
            row[column] = rng.choice(values)

    for field in table.schema:
        if field.type in EDGE_CASE_VALUES and field.name != UNIQUE_STRING_KEYS.get(
            table_name
        ):
            inject_values(field.name, 12, EDGE_CASE_VALUES[field.type])
    for column in HOT_KEY_COLUMNS.get(table_name, "").split():
        inject_values(column, 3, [table[column].drop_null()[0].as_py()])
    for column in NULLABLE_COLUMNS[table_name].split():
        inject_values(column, 12, [None])
    if dedup_key := DEDUP_KEYS.get(table_name):
        rows_by_key = {row[dedup_key]: row for row in rows}
        rows = [rows_by_key[row[dedup_key]] for row in rows]
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 5) + [rows[-1]] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


@pytest.fixture(scope="module")
def rough_dir(tmp_path_factory):
    """Return a directory with fuzzed copies of the smallest input tables, each split into several Parquet files."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(5)
    for name in INPUT_SCHEMAS:
        table = pq.read_table(input_path(data_dir("sf0.001"), name))
        rows = fuzz_table(name, table, rng)
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(input_path(data_dir("sf0.001"), name)).empty_table(),
            input_path(output_dir, name),
        )
    return output_dir


@parametrize_queries
def test_matches_sql_on_original_tables(spark, query, sql):
    assert_matches_sql(query(spark, data_dir("sf0.01")), data_dir("sf0.01"), sql)


@parametrize_queries
def test_matches_sql_on_fuzzed_tables_without_auto_broadcast(
    spark, set_option, rough_dir, query, sql
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_matches_sql(query(spark, rough_dir), rough_dir, sql)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    if query is weekly_refresh_run:
        with pytest.raises(ValueError, match="no rows to train on"):
            query(spark, empty_dir)
    else:
        assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
