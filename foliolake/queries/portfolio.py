"""Queries for portfolio reports, the dashboard and the web app's panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foliolake.operators import portfolio
from foliolake.operators.evidence import (
    join_project_attributes,
    compute_report_coverage,
)
from foliolake.plans.dashboards import refresh_app_panels, refresh_dashboard
from foliolake.queries.projects import (
    GOLD_COMMITMENTS_BY_SECTOR_SQL,
    PROJECT_FEATURES_BUILD_SQL,
    feature_rows,
)
from foliolake.sources.inputs import read_input
from foliolake.sources.lakehouse import Lakehouse

BILLIONS_SQL = "round(sum(commitment_usd) / 1e7) / 100"
COMPLETION_RATE_SQL = "round(1000 * sum(label) / count(*)) / 10"
KNOWN_REGION_FEATURES_SQL = (
    f"SELECT * FROM ({PROJECT_FEATURES_BUILD_SQL}) WHERE region <> 'Unknown'"
)

TOP_SECTORS_PER_REGION_SQL = f"""
SELECT * FROM (
    SELECT *, (row_number() OVER by_size)::INT AS rank FROM ({GOLD_COMMITMENTS_BY_SECTOR_SQL})
    WHERE region || primary_sector IS NOT NULL
    WINDOW by_size AS (PARTITION BY region ORDER BY total_commitment_usd DESC NULLS LAST, primary_sector))
WHERE rank <= 3"""


def top_sectors_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three sectors by total commitment in each region."""
    return portfolio.top_sectors_per_region(
        portfolio.commitments_by_sector(read_input(spark, data_dir, "projects"))
    )


TOP_COUNTRIES_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY total_commitment_billions DESC NULLS LAST, country))::INT AS rank
FROM (SELECT country, count(*) AS projects, {BILLIONS_SQL} AS total_commitment_billions FROM projects GROUP BY ALL)
WHERE country IS NOT NULL QUALIFY rank <= 15"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by total commitment."""
    return portfolio.top_countries(read_input(spark, data_dir, "projects"))


PORTFOLIO_GROWTH_SQL = f"""
SELECT year(approval_date)::INT AS approval_year, count(*) AS projects_approved,
       {BILLIONS_SQL} AS total_commitment_billions
FROM projects WHERE approval_date IS NOT NULL GROUP BY ALL"""


def portfolio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the project count and total commitment (USD billions) per approval year."""
    return portfolio.compute_portfolio_growth(read_input(spark, data_dir, "projects"))


COMPLETION_BY_REGION_SQL = f"""
SELECT region, count(*) AS n_projects, {COMPLETION_RATE_SQL} AS completion_rate_pct
FROM ({KNOWN_REGION_FEATURES_SQL}) GROUP BY region HAVING n_projects > 50"""


def completion_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion rate for each region with more than 50 Closed or Dropped projects."""
    return portfolio.completion_by_region(feature_rows(spark, data_dir))


SECTOR_REGION_DRILLDOWN_SQL = f"""
SELECT primary_sector, region, count(*) AS n_projects, {COMPLETION_RATE_SQL} AS completion_rate_pct,
       round(sum(commitment_usd) / (count(*) * 1e5)) / 10 AS avg_commitment_musd
FROM ({KNOWN_REGION_FEATURES_SQL}) GROUP BY ALL"""


def sector_region_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion rate and average commitment per sector and region."""
    return portfolio.sector_drilldown(feature_rows(spark, data_dir))


LOWEST_REGION_PER_SECTOR_SQL = f"""
SELECT primary_sector, region, count(*) AS n_projects, {COMPLETION_RATE_SQL} AS completion_rate_pct
FROM ({KNOWN_REGION_FEATURES_SQL}) GROUP BY primary_sector, region
QUALIFY row_number() OVER (PARTITION BY primary_sector ORDER BY sum(label) / count(*), region) = 1"""


def lowest_region_per_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region with the lowest completion rate for each sector."""
    return portfolio.lowest_region(feature_rows(spark, data_dir)).drop(
        "sector_projects", "sector_regions"
    )


PORTFOLIO_DASHBOARD_REFRESH_SQL = f"""
SELECT 'top_sectors' AS widget, region AS item, primary_sector AS detail, project_count AS n_projects,
       total_commitment_usd AS figure FROM ({TOP_SECTORS_PER_REGION_SQL})
UNION ALL SELECT 'top_countries', country, NULL, projects, total_commitment_billions FROM ({TOP_COUNTRIES_SQL})
UNION ALL SELECT 'growth', approval_year::VARCHAR, NULL, projects_approved, total_commitment_billions
FROM ({PORTFOLIO_GROWTH_SQL})
UNION ALL SELECT 'completion', region, NULL, n_projects, completion_rate_pct FROM ({COMPLETION_BY_REGION_SQL})"""


def portfolio_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard's four result sets and return their union."""
    widget_dfs = refresh_dashboard(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "projects")
    )
    exprs = {
        "top_sectors": (
            "region",
            "primary_sector",
            "project_count",
            "total_commitment_usd",
        ),
        "top_countries": ("country", "NULL", "projects", "total_commitment_billions"),
        "growth": (
            "string(approval_year)",
            "NULL",
            "projects_approved",
            "total_commitment_billions",
        ),
        "completion": ("region", "NULL", "n_projects", "completion_rate_pct"),
    }
    combined_df = reduce(
        DataFrame.union,
        (widget_dfs[name].selectExpr(f"'{name}'", *exprs[name]) for name in exprs),
    )
    return combined_df.toDF("widget", "item", "detail", "n_projects", "figure")


APP_ANALYTICS_REFRESH_SQL = f"""
SELECT 'headline' AS panel, 'projects' AS item, count(*) AS n, NULL::DOUBLE AS figure FROM projects
UNION ALL SELECT 'headline', 'feature_rows', count(*), NULL FROM ({PROJECT_FEATURES_BUILD_SQL})
UNION ALL SELECT 'completion', region, count(*), {COMPLETION_RATE_SQL}
FROM ({KNOWN_REGION_FEATURES_SQL}) GROUP BY region
UNION ALL (SELECT 'countries', country, NULL, {BILLIONS_SQL} FROM projects
           WHERE country IS NOT NULL AND commitment_usd IS NOT NULL
           GROUP BY country ORDER BY sum(commitment_usd) DESC, country LIMIT 15)
UNION ALL SELECT 'trend', approval_year::VARCHAR, NULL, coalesce(total_commitment_billions, 0)
FROM ({PORTFOLIO_GROWTH_SQL}) WHERE approval_year BETWEEN 1970 AND 2026
UNION ALL SELECT DISTINCT 'sectors', primary_sector, NULL, NULL FROM ({PROJECT_FEATURES_BUILD_SQL})"""


def app_analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the web app's headline counts and analytics panels."""
    return refresh_app_panels(
        Lakehouse.scratch(spark), read_input(spark, data_dir, "projects")
    )


CHUNKS_WITH_PROJECTS_SQL = """
SELECT chunk_id, c.project_id, text, p.project_id IS NOT NULL AS linked, country, region, primary_sector, status,
       commitment_usd
FROM chunk_vectors c LEFT JOIN projects p ON p.project_id = c.project_id"""


def chunks_with_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each report chunk with its project's attributes to support metadata filtering."""
    chunks_df = read_input(spark, data_dir, "chunk_vectors").drop("embedding")
    return join_project_attributes(chunks_df, read_input(spark, data_dir, "projects"))


REPORT_COVERAGE_BY_SECTOR_SQL = """
SELECT region, primary_sector, count(*) AS n_projects, count(*) FILTER (chunks > 0) AS n_covered,
       sum(chunks)::BIGINT AS n_chunks, count(*) FILTER (chunks > 0) / count(*) AS coverage,
       coalesce(sum(commitment_usd) FILTER (chunks > 0), 0) AS covered_commitment_usd
FROM (SELECT *, (SELECT count(*) FROM chunk_vectors c WHERE c.project_id = p.project_id) AS chunks
      FROM projects p WHERE status = 'Closed')
GROUP BY ALL"""


def report_coverage_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of closed projects with indexed reports per region and sector."""
    return compute_report_coverage(
        read_input(spark, data_dir, "projects"),
        read_input(spark, data_dir, "chunk_vectors"),
    )
