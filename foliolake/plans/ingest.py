"""Ingest paginated feed responses into the bronze table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    current_timestamp,
    left,
    length,
    lit,
    struct,
    substr,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from foliolake.operators.cleaning import DATE_COLUMNS, FIELD_MAPPING, INGESTED_AT
from foliolake.operators.paging import (
    PaginationConfig,
    extract_accepted_records,
    trace_pagination,
)
from foliolake.operators.profiling import non_null_count_exprs
from foliolake.sources import tables
from foliolake.sources.files import read_jsonl, write_jsonl
from foliolake.sources.journal import move_folder, path_exists
from foliolake.sources.lakehouse import Lakehouse

# Columns that are always present in bronze, even if no record in a load has them.
EXPECTED_COLUMNS = {
    **dict.fromkeys(FIELD_MAPPING.values(), "string"),
    "_pull_id": "bigint",
    "_page_offset": "bigint",
}


def ingest_bronze(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Overwrite bronze with ``raw`` and one ``_ingested_at``, recording row and non-null date counts in the history."""
    raw_columns = {name.lower() for name in raw.columns}
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in EXPECTED_COLUMNS.items()
        if name not in raw_columns
    }
    bronze = raw.withColumns({**missing_columns, INGESTED_AT: current_timestamp()})
    date_metrics = non_null_count_exprs(
        bronze, [FIELD_MAPPING[name] for name in DATE_COLUMNS]
    )
    return lake.write(tables.BRONZE, bronze, date_metrics)


def _with_source_metadata(records: DataFrame) -> DataFrame:
    """Return each record's JSON as ``line``, with ``_pull_id`` and ``_page_offset`` fields appended."""
    metadata_json = to_json(
        struct(
            col("pull_id").alias("_pull_id"), col("page_offset").alias("_page_offset")
        )
    )
    record_json = col("record_json")
    merged_json = concat(
        left(record_json, length(record_json) - 1),
        lit(","),
        substr(metadata_json, lit(2)),
    )
    return records.select(
        when(record_json.rlike(r"\A\{\s*\}"), metadata_json)
        .otherwise(merged_json)
        .alias("line")
    )


def _write_to_landing(lake: Lakehouse, lines: DataFrame) -> str:
    """Replace the load in the landing area with ``lines``, archiving the previous load, and return the landing path."""
    landing_path = f"{lake.area('landing')}/projects"
    archive_path = f"{lake.area('landing')}_archive/{uuid.uuid4().hex}"
    write_jsonl(lines, staging_path := f"{archive_path}-incoming", "line")
    if path_exists(lake.spark, landing_path):
        move_folder(lake.spark, landing_path, archive_path)
    move_folder(lake.spark, staging_path, landing_path)
    return landing_path


def ingest_projects(
    lake: Lakehouse,
    attempts: DataFrame,
    config: PaginationConfig = PaginationConfig(),
    schema: StructType | str | None = None,
) -> DataFrame:
    """Trace pagination for each pull, land the accepted records as JSON Lines and overwrite bronze from those files.

    ``attempts`` is a recorded log or the result of ``read_paged_api``. Every attempted offset is stored, along with
    the error for those that failed. The new load replaces the previous one in the landing area.
    """
    page_trace = lake.write(
        tables.PULL_PAGES,
        trace_pagination(attempts, config).drop("record_ids"),
        {"dead": count("error")},
    )
    landing_path = _write_to_landing(
        lake,
        _with_source_metadata(
            extract_accepted_records(attempts, page_trace, config.feed)
        ),
    )
    return ingest_bronze(lake, read_jsonl(lake.spark, landing_path, schema))
