"""Queries that build and profile the silver, gold and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliolake.operators import profiling
from foliolake.operators.cleaning import (
    clean_records,
    summarize_rejected_values,
    build_status_history,
)
from foliolake.operators.features import build_features
from foliolake.operators.portfolio import with_sector_totals
from foliolake.plans import transform
from foliolake.sources import tables
from foliolake.sources.inputs import (
    INPUT_SCHEMAS,
    input_path,
    inspect_input,
    read_input,
)
from foliolake.sources.lakehouse import Lakehouse

PARSED_DATE_SQL = r"""CASE
    WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\dZ')
        THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')::DATE
    WHEN regexp_full_match({text}, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d:\d\d [AP]M')
        THEN try_strptime({text}, '%m/%d/%Y %I:%M:%S %p')::DATE END"""

PARSED_AMOUNT_SQL = r"""try_cast(regexp_extract(replace(totalamt, ',', ''), '^-?\d+(\.\d+)?$') AS DOUBLE)"""

CLEANED_RECORDS_SQL = f"""
SELECT id AS project_id, project_name, countryname AS country, regionname AS region, sectorname AS primary_sector,
       lendinginstr AS lending_instrument, status,
       {PARSED_DATE_SQL.format(text="boardapprovaldate")} AS approval_date,
       {PARSED_DATE_SQL.format(text="closingdate")} AS closing_date,
       {PARSED_AMOUNT_SQL} AS commitment_usd, _ingested_at AS loaded_at
FROM projects_raw WHERE id <> ''"""

LATEST_FIRST_SQL = """
loaded_at DESC NULLS LAST, approval_date DESC NULLS LAST, closing_date DESC NULLS LAST,
commitment_usd DESC NULLS LAST, country DESC NULLS LAST, lending_instrument DESC NULLS LAST,
primary_sector DESC NULLS LAST, project_name DESC NULLS LAST, region DESC NULLS LAST, status DESC NULLS LAST"""

LATEST_RECORDS_SQL = f"""
SELECT * FROM ({CLEANED_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY {LATEST_FIRST_SQL}) = 1"""

SILVER_PROJECTS_BUILD_SQL = f"SELECT * EXCLUDE (loaded_at) FROM ({LATEST_RECORDS_SQL})"


def silver_projects_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate bronze records, and write one typed row per project to silver."""
    return transform.build_silver(
        Lakehouse.scratch(spark), inspect_input(spark, data_dir, "projects_raw")
    )


RAW_VALUE_REJECTS_SQL = f"""
SELECT column_name, raw_value, count(*) AS n_rows, count(DISTINCT nullif(id, '')) AS n_projects,
       min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen
FROM (
    SELECT 'boardapprovaldate' AS column_name, boardapprovaldate AS raw_value, id, _ingested_at FROM projects_raw
    WHERE {PARSED_DATE_SQL.format(text="boardapprovaldate")} IS NULL
    UNION ALL SELECT 'closingdate', closingdate, id, _ingested_at FROM projects_raw
    WHERE {PARSED_DATE_SQL.format(text="closingdate")} IS NULL
    UNION ALL SELECT 'totalamt', totalamt, id, _ingested_at FROM projects_raw WHERE {PARSED_AMOUNT_SQL} IS NULL)
WHERE raw_value IS NOT NULL GROUP BY ALL"""


def raw_value_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw dates and amounts that fail to parse, to help identify new source formats."""
    return summarize_rejected_values(read_input(spark, data_dir, "projects_raw"))


def _create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.scratch(spark)
    lake.register(
        tables.SILVER, input_path(data_dir, "projects"), INPUT_SCHEMAS["projects"]
    )
    return lake


SILVER_PROJECTS_UPSERT_SQL = f"""
WITH source AS ({SILVER_PROJECTS_BUILD_SQL})
SELECT *, 'kept' AS change FROM projects ANTI JOIN source USING (project_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM projects)
UNION ALL SELECT *, if(project_id IN (SELECT project_id FROM projects), 'updated', 'inserted')
FROM (FROM source EXCEPT FROM projects)"""


def silver_projects_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new loads into silver and return the merged table with each project's change type."""
    lake = _create_lake_with_silver(spark, data_dir)
    merged_df = transform.upsert_silver(
        lake, read_input(spark, data_dir, "projects_raw")
    )
    changes_df = lake.read(tables.SILVER_CHANGES, ["project_id", "change"])
    return merged_df.join(changes_df, "project_id", "left").fillna({"change": "kept"})


PROJECT_STATUS_HISTORY_SQL = """
WITH seen AS (
    SELECT id AS project_id, _ingested_at AS seen_at, max(status) AS status
    FROM projects_raw WHERE id <> '' GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY project_id ORDER BY seen_at)
            - row_number() OVER (PARTITION BY project_id, status ORDER BY seen_at) AS island FROM seen
), spells AS (
    SELECT project_id, status, min(seen_at) AS valid_from, count(*) AS n_loads FROM islands
    GROUP BY project_id, status, island
)
SELECT project_id, (row_number() OVER later)::INT AS spell_no, status, valid_from,
       lead(valid_from) OVER later AS valid_to, n_loads
FROM spells WINDOW later AS (PARTITION BY project_id ORDER BY valid_from)"""


def project_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each project's status history (SCD Type 2) from the weekly loads."""
    return build_status_history(
        clean_records(read_input(spark, data_dir, "projects_raw"))
    )


GOLD_COMMITMENTS_BY_SECTOR_SQL = """
SELECT region, primary_sector, sum(commitment_usd) AS total_commitment_usd, count(*) AS project_count
FROM projects GROUP BY ALL"""


def gold_commitments_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of total commitment and project count per region and sector."""
    return transform.build_gold(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "projects")
    )


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH loads AS (
    SELECT *, date_trunc('week', make_timestamp(epoch_us(loaded_at)))::DATE AS loaded_in FROM ({CLEANED_RECORDS_SQL})
), states AS (
    SELECT * FROM (SELECT DISTINCT loaded_in AS week_start FROM loads)
    JOIN (FROM loads UNION ALL BY NAME FROM projects) ON loaded_in IS NULL OR loaded_in <= week_start
    QUALIFY row_number() OVER (PARTITION BY week_start, project_id ORDER BY {LATEST_FIRST_SQL}) = 1
)
SELECT week_start, region, primary_sector, sum(commitment_usd) AS total_commitment_usd, count(*) AS project_count
FROM states GROUP BY ALL"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the weekly loads to silver and return a snapshot of the gold totals after each week."""
    lake = _create_lake_with_silver(spark, data_dir)
    return transform.refresh_gold_by_week(
        lake, read_input(spark, data_dir, "projects_raw")
    )


PROJECT_FEATURES_BUILD_SQL = """
SELECT project_id, coalesce(region, 'Unknown') AS region, coalesce(primary_sector, 'Unknown') AS primary_sector,
       coalesce(lending_instrument, 'Unknown') AS lending_instrument, commitment_usd,
       coalesce(year(approval_date), 0)::INT AS approval_year,
       coalesce(closing_date - approval_date, -1)::INT AS planned_duration_days,
       (approval_date IS NOT NULL)::INT AS has_approval_date, (closing_date IS NOT NULL)::INT AS has_closing_date,
       (status = 'Closed')::INT AS label
FROM projects WHERE status IN ('Closed', 'Dropped') AND commitment_usd IS NOT NULL"""


def project_features_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's feature table, keeping projects with null dates so the Dropped class is not filtered out."""
    return transform.build_feature_table(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "projects")
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature rows without writing the feature table."""
    return build_features(read_input(spark, data_dir, "projects"))


PROJECT_TRANSFORM_RUN_SQL = f"""
WITH projects AS ({SILVER_PROJECTS_BUILD_SQL})
SELECT s.project_id, s.status, s.commitment_usd, f.label, f.planned_duration_days,
       g.total_commitment_usd AS sector_commitment_usd, g.project_count AS sector_project_count
FROM projects s LEFT JOIN ({PROJECT_FEATURES_BUILD_SQL}) f USING (project_id)
JOIN ({GOLD_COMMITMENTS_BY_SECTOR_SQL}) g
  ON g.region IS NOT DISTINCT FROM s.region AND g.primary_sector IS NOT DISTINCT FROM s.primary_sector"""


def project_transform_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver, gold and feature tables from bronze and join them into one row per project."""
    lake = Lakehouse.scratch(spark)
    transform.run_transform(lake, inspect_input(spark, data_dir, "projects_raw"))
    silver_df = with_sector_totals(lake.read(tables.SILVER), lake.read(tables.GOLD))
    features_df = lake.read(
        tables.FEATURES, ["project_id", "label", "planned_duration_days"]
    )
    columns = [
        "status",
        "commitment_usd",
        *features_df.columns[1:],
        "sector_commitment_usd",
        "sector_project_count",
    ]
    return silver_df.join(features_df, "project_id", "left").select(
        "project_id", *columns
    )


COLUMN_FILL_PROFILE_SQL = """
SELECT 'projects_raw' AS table_name, column_name, (SELECT count(*) FROM projects_raw) AS n_rows, n_filled
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM projects_raw) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
UNION ALL SELECT 'projects', column_name, (SELECT count(*) FROM projects), n_filled
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM projects) ON COLUMNS(*) INTO NAME column_name VALUE n_filled)"""


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and non-null count for each bronze and silver column."""
    bronze_profile_df, silver_profile_df = (
        profiling.profile_non_null_counts(inspect_input(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("projects_raw", "projects")
    )
    return bronze_profile_df.unionByName(silver_profile_df)


STATUS_COUNTS_SQL = "SELECT status, count(*) AS n FROM projects GROUP BY ALL"


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count projects per status, most frequent first."""
    return profiling.value_counts(read_input(spark, data_dir, "projects"), "status")


COMPLETENESS_BY_STATUS_SQL = """
SELECT status, count(*) AS total, count(approval_date) AS has_approval_date, count(commitment_usd) AS has_commitment
FROM projects WHERE status <> 'Closed' GROUP BY ALL"""


def completeness_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null approval dates and amounts per status, excluding Closed, to diagnose a missing label class."""
    return profiling.completeness_by_status(read_input(spark, data_dir, "projects"))


FEATURE_FUNNEL_SQL = """
SELECT ['status_filter', 'derived', 'amount_required', 'saved'][stage_no] AS stage, stage_no, label,
       (SELECT count(*) FROM projects
        WHERE status = if(label = 1, 'Closed', 'Dropped') AND (stage_no < 3 OR commitment_usd IS NOT NULL)) AS n
FROM (SELECT unnest([1, 2, 3, 4]) AS stage_no, label FROM (VALUES (0), (1)) labels(label))"""


def feature_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label after each stage of the feature build to show where rows are filtered out."""
    silver_df = read_input(spark, data_dir, "projects")
    return profiling.feature_funnel(
        silver_df, transform.build_feature_table(Lakehouse.scratch(spark), silver_df)
    )


LABEL_BALANCE_SQL = f"""
WITH features AS ({PROJECT_FEATURES_BUILD_SQL})
SELECT label, count(*) AS n, round(1000 * count(*) / (SELECT count(*) FROM features)) / 10 AS pct
FROM features GROUP BY label"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of Closed and Dropped projects among the feature rows."""
    return profiling.label_balance(feature_rows(spark, data_dir))


def commitment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 99th percentile of commitment per sector and status."""
    percentiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    silver_df = read_input(spark, data_dir, "projects")
    profile_df = profiling.profile_percentiles(
        silver_df, ["primary_sector", "status"], "commitment_usd", percentiles
    )
    return profile_df.drop("maximum")
