"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "api_pages": """
        request_id bigint, pull_id bigint, feed string, page_offset int, attempt int,
        fetched_at timestamp, http_status int, body string""",
    "projects_raw": """
        id string, project_name string, countryname string, regionname string, sectorname string,
        lendinginstr string, status string, boardapprovaldate string, closingdate string, totalamt string,
        _ingested_at timestamp""",
    "projects": """
        project_id string, project_name string, country string, region string, primary_sector string,
        lending_instrument string, status string, approval_date date, closing_date date,
        commitment_usd double""",
    "report_files": """
        file_id bigint, pdfurl string, doc_id string, project_id string, fetched_at timestamp,
        http_status int, content binary""",
    "chunk_vectors": "chunk_id string, project_id string, text string, embedding array<float>",
    "golden_questions": """
        question_id bigint, question string, reference string, sector string, embedding array<float>""",
    "judge_replies": """
        reply_id bigint, eval_run_id bigint, question_id bigint, replied_at timestamp, graded_text string,
        reply string""",
    "run_timeline": """
        job_id string, run_id string, task_key string, run_name string, result_state string,
        period_start_time timestamp, period_end_time timestamp,
        job_info struct<name: string, creator_id: string, create_time: timestamp>""",
    "query_history": """
        statement_id bigint, statement_text string, executed_by string, total_duration_ms bigint,
        execution_status string, start_time timestamp""",
    "audit_events": """
        event_id bigint, event_time timestamp, user_identity struct<email: string, kind: string>,
        service_name string, action_name string, table_name string,
        operation_parameters map<string, string>, operation_metrics map<string, string>,
        source_tables array<string>""",
    "endpoint_usage": """
        call_id bigint, served_entity_id string, endpoint_name string, request_time timestamp,
        window_start_time timestamp, status_code int, input_token_count bigint, output_token_count bigint""",
    "billing_usage": """
        record_id bigint, usage_date date, sku_name string, record_type string,
        usage_quantity decimal(18, 6),
        usage_metadata struct<job_id: string, run_id: string, endpoint_name: string>""",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))


def inspect_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with the schema inferred from its files, for jobs that validate or list its columns."""
    return spark.read.parquet(input_path(data_dir, table))


def stream_input(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, splitting any backlog into micro-batches."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The braces make the path a glob, which the file source accepts for a single file as well as a directory.
    return reader.parquet(input_path(data_dir, f"{{{table}}}"))
