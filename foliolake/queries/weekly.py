"""Query that runs the weekly refresh pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliolake.models.standins import (
    echo_context,
    hashed_term_counts,
    word_overlap_judge,
)
from foliolake.plans.weekly import WeeklySettings, summarize_refresh, run_weekly_refresh
from foliolake.queries.ingest import PAGE_ENTRIES_SQL, PULL_WALK_SQL, SHOWN_FIELDS_SQL
from foliolake.queries.projects import (
    GOLD_COMMITMENTS_BY_SECTOR_SQL,
    PROJECT_FEATURES_BUILD_SQL,
    SILVER_PROJECTS_BUILD_SQL,
)
from foliolake.queries.reports import (
    REPORT_DOWNLOAD_METADATA_SQL,
    REPORT_INDEX_BUILD_SQL,
)
from foliolake.sources.lakehouse import Lakehouse

WEEKLY_REFRESH_RUN_SQL = rf"""
WITH projects_raw AS (
    SELECT {SHOWN_FIELDS_SQL}, (record ->> 'project_name') AS project_name, (record ->> 'countryname') AS countryname,
           (record ->> 'regionname') AS regionname, (record ->> 'sectorname') AS sectorname,
           (record ->> 'lendinginstr') AS lendinginstr, now() AS _ingested_at
    FROM ({PAGE_ENTRIES_SQL}) WHERE is_object AND request_id IN (SELECT kept_request FROM ({PULL_WALK_SQL}))
), projects AS ({SILVER_PROJECTS_BUILD_SQL}), chunks AS ({REPORT_INDEX_BUILD_SQL}), classes AS (
    SELECT count(*) AS n, round(count(*) / 5)::BIGINT AS n_test FROM ({PROJECT_FEATURES_BUILD_SQL}) GROUP BY label
)
SELECT output, task, n_rows::BIGINT AS n_rows, 1 AS times_built FROM (
    SELECT 'bronze' AS output, 'ingest' AS task, count(*) AS n_rows FROM projects_raw
    UNION ALL SELECT 'silver', 'transform', count(*) FROM projects
    UNION ALL SELECT 'gold', 'transform', count(*) FROM ({GOLD_COMMITMENTS_BY_SECTOR_SQL})
    UNION ALL SELECT 'features', 'transform', sum(n) FROM classes
    UNION ALL SELECT 'model', 'train', sum(n - n_test) FROM classes
    UNION ALL SELECT 'metadata', 'index', count(n_bytes) FROM ({REPORT_DOWNLOAD_METADATA_SQL})
    UNION ALL SELECT unnest(['chunks', 'embeddings']), 'index', count(*) FROM chunks
    UNION ALL SELECT 'test_scores', 'evaluate', sum(n_test) FROM classes
    UNION ALL SELECT 'eval_results', 'evaluate', count(reference) FROM golden_questions
    WHERE regexp_matches(question, '[^\s\pZ\x0B\x85]'))"""


def weekly_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly refresh with stub models, stop and resume after the transform task, and return row counts."""
    lake, run_id = Lakehouse.scratch(spark), "weekly"
    settings = WeeklySettings(hashed_term_counts, echo_context, word_overlap_judge)
    run_weekly_refresh(lake, data_dir, run_id, settings, stop_after="transform")
    run_weekly_refresh(lake, data_dir, run_id, settings)
    return summarize_refresh(lake, run_id)
