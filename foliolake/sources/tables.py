"""Names of the tables published by the jobs."""

PULL_PAGES = "bronze.pull_pages"
BRONZE = "bronze.projects_raw"
STREAMED_BRONZE = "bronze.project_records"
QUARANTINE = "bronze.failed_pages"

SILVER = "silver.projects"
SILVER_CHANGES = "silver.project_changes"
SILVER_BEFORE_LOADS = "silver.projects_before_loads"
WEEKLY_LOADS = "silver.weekly_loads"

GOLD = "gold.commitments_by_sector"
GOLD_BY_WEEK = "gold.commitments_by_week"
LOAD_CHECKS = "gold.load_checks"
APP_PANELS = "gold.app_panels"
SECTOR_DRILLDOWN = "gold.sector_drilldown"
SECTOR_BRIEFINGS = "gold.sector_briefings"
SECTOR_ANSWERS = "gold.sector_answers"
HOURLY_USAGE = "gold.endpoint_usage_hourly"
ACCESS_SESSIONS = "gold.access_sessions"

# Landed reports are packed into Parquet files in their file area to avoid millions of objects in storage.
REPORT_FILES = "docs.raw_pdfs"
REPORT_DOWNLOADS = "docs.report_downloads"
REPORT_METADATA = "docs.report_metadata"
SEARCH_PAGES = "docs.search_pages"
EXTRACTIONS = "docs.report_extractions"
FOLDER_TEXTS = "docs.folder_texts"
CHUNKS = "docs.report_chunks"
CHUNKED_VERSIONS = "docs.chunked_editions"
INDEX = "docs.chunk_vectors"
INDEX_CHANGES = "docs.index_changes"
INDEX_REPAIRS = "docs.index_repairs"
INDEXED_VERSIONS = "docs.indexed_editions"
QUESTION_VECTORS = "docs.question_vectors"
CELL_CENTROIDS = "docs.cell_means"
CHUNK_CELLS = "docs.chunk_cells"
SEARCH_CELLS = "docs.search_cells"
SEARCH_VECTORS = "docs.search_vectors"
BEST_PASSAGES = "docs.best_passages"
ANSWERS = "docs.answers"

FEATURES = "ml.project_features"
TRAINING_RUNS = "ml.training_runs"
HOLDOUT_SCORES = "ml.holdout_scores"
TEST_SCORES = "ml.test_scores"
EVALUATION_RUNS = "ml.evaluation_runs"
OPEN_SCORES = "ml.open_project_scores"
SUPPLIED_SCORES = "ml.supplied_project_scores"
STREAMED_SCORES = "ml.streamed_scores"
ANSWER_GRADES = "ml.answer_grades"
ANSWER_GRADE_MEANS = "ml.answer_grade_means"
JUDGE_LOG = "ml.judge_replies"
GRADING_RUNS = "ml.grading_runs"
REGRADED_ANSWERS = "ml.regraded_answers"
