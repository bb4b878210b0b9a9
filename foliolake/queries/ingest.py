"""Queries for lakehouse setup and paginated API ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators.paging import (
    describe_records,
    profile_field_types,
    summarize_pull_completeness,
    trace_pagination,
)
from foliolake.plans.catalog import describe_lakehouse, set_up_lakehouse
from foliolake.plans.ingest import ingest_projects
from foliolake.sources import tables
from foliolake.sources.inputs import input_path, read_input
from foliolake.sources.lakehouse import Lakehouse

# Raw fields included in the bronze query output.
DISPLAY_FIELDS = ("id", "status", "boardapprovaldate", "closingdate", "totalamt")
SHOWN_FIELDS_SQL = ", ".join(
    f"(record ->> '{field}') AS {field}" for field in DISPLAY_FIELDS
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so reject them explicitly outside string literals.
IS_JSON_OBJECT_SQL = r"""coalesce(
    try(json_type({text})) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'), false)"""

GOOD_PAGES_SQL = f"""
SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM api_pages
WHERE http_status = 200 AND {IS_JSON_OBJECT_SQL.format(text="body")}"""

PAGE_ENTRIES_SQL = f"""
SELECT p.* EXCLUDE (body, entries), e.key AS record_key, e.value AS record, e.type = 'OBJECT' AS is_object
FROM (SELECT *, json_extract(body, '/' || feed) AS entries FROM ({GOOD_PAGES_SQL})) p, json_each(p.entries) e
WHERE json_type(p.entries) = 'OBJECT'"""

PULL_WALK_SQL = f"""
WITH RECURSIVE page AS (
    SELECT pull_id, page_offset, request_id,
           coalesce(json_type(body, '$.projects') = 'OBJECT' AND len(json_keys(body, '$.projects')) > 0, false)
               AS has_entries,
           coalesce(try_cast(regexp_extract(body ->> 'total', '^-?[0-9]+$') AS BIGINT), 0) AS total
    FROM ({GOOD_PAGES_SQL}) WHERE feed = 'projects' AND attempt <= 4
    QUALIFY row_number() OVER (PARTITION BY pull_id, page_offset ORDER BY attempt, request_id) = 1
), walk AS (
    SELECT DISTINCT pull_id, -200 AS page_offset, 0 AS dead_run, NULL::BIGINT AS kept_request,
           NULL::BIGINT AS total, NULL::VARCHAR AS stop_reason
    FROM api_pages WHERE feed = 'projects'
    UNION ALL
    SELECT w.pull_id, w.page_offset + 200, if(p.request_id IS NULL, w.dead_run + 1, 0),
           if(p.has_entries, p.request_id, NULL), p.total,
           CASE WHEN p.request_id IS NULL THEN if(w.dead_run = 2, 'dead', NULL)
                WHEN NOT p.has_entries THEN 'empty'
                WHEN w.page_offset + 400 >= p.total THEN 'total'
                WHEN w.page_offset + 400 > 25000 THEN 'limit' END
    FROM walk w LEFT JOIN page p ON p.pull_id = w.pull_id AND p.page_offset = w.page_offset + 200
    WHERE w.stop_reason IS NULL
)
SELECT * FROM walk WHERE page_offset >= 0"""

CATALOG_LISTING_SQL = """
SELECT 'bronze' AS layer, 'projects_raw' AS table_name, (SELECT count(*) FROM projects_raw) AS row_count
UNION ALL SELECT 'silver', 'projects', (SELECT count(*) FROM projects)
UNION ALL SELECT 'docs', 'chunk_vectors', (SELECT count(*) FROM chunk_vectors)
UNION ALL VALUES ('gold', NULL, NULL), ('ml', NULL, NULL)"""

LAKEHOUSE_SETUP_SQL = f"""
SELECT layer, table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'FLOAT[]' THEN 'array<float>'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END AS data_type, row_count
FROM ({CATALOG_LISTING_SQL}) LEFT JOIN information_schema.columns USING (table_name)"""


def lakehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the layers and storage directories, register three input tables, and list all catalog columns."""
    lake = Lakehouse.scratch(spark, in_catalog=True)
    table_names = (tables.BRONZE, tables.SILVER, tables.INDEX)
    set_up_lakehouse(
        lake,
        {table: input_path(data_dir, table.partition(".")[2]) for table in table_names},
    )
    return describe_lakehouse(lake)


PROJECT_INGEST_TO_BRONZE_SQL = f"""
SELECT pull_id, page_offset, {SHOWN_FIELDS_SQL} FROM ({PAGE_ENTRIES_SQL})
WHERE is_object AND request_id IN (SELECT kept_request FROM ({PULL_WALK_SQL}))"""


def project_ingest_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every recorded pull of the project feed into bronze and return each record's main fields."""
    bronze_df = ingest_projects(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "api_pages")
    )
    field_exprs = (f"string({field}) AS {field}" for field in DISPLAY_FIELDS)
    return bronze_df.selectExpr(
        "_pull_id AS pull_id", "int(_page_offset) AS page_offset", *field_exprs
    )


API_PULL_COMPLETENESS_SQL = f"""
WITH steps AS ({PULL_WALK_SQL}), pulls AS (
    SELECT pull_id, count(kept_request) AS pages_kept, count(*) FILTER (dead_run > 0) AS dead_pages,
           arg_max(total, page_offset) FILTER (kept_request IS NOT NULL) AS announced_total,
           max(page_offset) AS last_offset, max(stop_reason) AS stop_reason
    FROM steps GROUP BY pull_id
), kept AS (
    SELECT pull_id, count(*) AS records, count(DISTINCT record ->> 'id') AS distinct_ids FROM ({PAGE_ENTRIES_SQL})
    WHERE is_object AND request_id IN (SELECT kept_request FROM steps) GROUP BY pull_id
)
SELECT pull_id, pages_kept, dead_pages, coalesce(records, 0) AS records, coalesce(distinct_ids, 0) AS distinct_ids,
       announced_total, last_offset, stop_reason
FROM pulls LEFT JOIN kept USING (pull_id)"""


def api_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's last offset, stop reason and record counts alongside the total reported by the API."""
    return summarize_pull_completeness(
        trace_pagination(read_input(spark, data_dir, "api_pages"))
    )


def api_records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid pages of both feeds into one row per entry."""
    return describe_records(read_input(spark, data_dir, "api_pages"))


LANDING_SCHEMA_DRIFT_SQL = f"""
SELECT *, count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field) > 1 AS conflicting FROM (
    SELECT m.key AS field,
           CASE WHEN m.type = 'VARCHAR' THEN 'string' WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(m.type) END AS json_type,
           count(*) AS n_records, count(DISTINCT pull_id) AS n_pulls,
           min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM ({PAGE_ENTRIES_SQL}) r, json_each(r.record) m WHERE feed = 'projects' AND is_object GROUP BY ALL)"""


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw project fields by JSON type to detect schema drift (new fields or type changes)."""
    return profile_field_types(read_input(spark, data_dir, "api_pages"))
