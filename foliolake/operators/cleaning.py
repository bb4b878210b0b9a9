"""Clean and deduplicate raw text records (bronze) into one typed row per project (silver)."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from foliolake.functions.dates import parse_date
from foliolake.functions.numbers import parse_amount
from foliolake.operators.ranking import deduplicate, add_running_totals
from foliolake.runtime import quoted, require_columns

# Maps each silver column to its source field in the feed.
FIELD_MAPPING = {
    "project_id": "id",
    "project_name": "project_name",
    "country": "countryname",
    "region": "regionname",
    "primary_sector": "sectorname",
    "lending_instrument": "lendinginstr",
    "status": "status",
    "approval_date": "boardapprovaldate",
    "closing_date": "closingdate",
    "commitment_usd": "totalamt",
}
SILVER_COLUMNS = tuple(FIELD_MAPPING)
DATE_COLUMNS = ("approval_date", "closing_date")
AMOUNT_COLUMNS = ("commitment_usd",)
INGESTED_AT = "_ingested_at"
# Maximum number of loads for which a project's history is sorted in a single task.
MAX_LOADS_PER_TASK = 100_000


def parse_dates(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as dates. Each column accepts both feed formats; invalid values become null."""
    return rows.withColumns({name: parse_date(col(name)) for name in columns})


def coerce_numeric(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast columns to double. Invalid strings become null, and missing columns are skipped."""
    types = dict(rows.dtypes)
    return rows.withColumns(
        {
            name: (
                parse_amount(col(name))
                if types[name] == "string"
                else col(name).cast("double")
            )
            for name in columns
            if name in types
        }
    )


def clean_records(
    bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Rename and cast bronze columns, dropping records without an ID. Ingestion time is kept as ``loaded_at``."""
    require_columns(bronze, [*mapping.values(), INGESTED_AT], "Bronze")
    fields = {name: quoted(mapping[name]) for name in SILVER_COLUMNS}
    # The bronze schema is inferred, so an ID may arrive as a number or a name as an array.
    select_exprs = {
        name: field if name in AMOUNT_COLUMNS else f"string({field})"
        for name, field in fields.items()
    }
    renamed = bronze.selectExpr(*select_exprs.values(), INGESTED_AT).toDF(
        *select_exprs, "loaded_at"
    )
    return coerce_numeric(
        parse_dates(renamed.filter("project_id != ''"), DATE_COLUMNS), AMOUNT_COLUMNS
    )


def latest_records(
    records: DataFrame, keys: Sequence[str] = ("project_id",)
) -> DataFrame:
    """Return the latest cleaned record per key.

    Ties are broken by the remaining silver columns in descending order, so input order does not affect the result.
    """
    tiebreakers = [desc(name) for name in sorted(SILVER_COLUMNS) if name not in keys]
    return deduplicate(records, keys, [desc("loaded_at"), *tiebreakers])


def to_silver(
    bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Return one typed row per project, from its latest load."""
    return latest_records(clean_records(bronze, mapping)).drop("loaded_at")


def classify_changes(
    source: DataFrame, target: DataFrame, key: str = "project_id"
) -> DataFrame:
    """Compare each source row to ``target`` and set ``change`` to ``inserted``, ``updated`` or ``unchanged``."""
    row_values = struct(*(name for name in source.columns if name != key))
    before = col("_before")
    change = (
        when(before.isNull(), "inserted")
        .when(before == row_values, "unchanged")
        .otherwise("updated")
    )
    joined = source.join(target.select(key, row_values.alias("_before")), key, "left")
    return joined.withColumn("change", change).drop("_before")


def summarize_rejected_values(
    bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Summarize raw dates and amounts that fail to parse, with counts and first and last ingestion times."""
    parsers = {mapping[name]: parse_date for name in DATE_COLUMNS}
    parsers |= {mapping[name]: parse_amount for name in AMOUNT_COLUMNS}
    rejected_values = [
        struct(
            lit(field).alias("column_name"),
            when(parse(col(field)).isNull(), col(field)).alias("raw_value"),
        )
        for field, parse in parsers.items()
    ]
    project_id = nullif(col(mapping["project_id"]), lit("")).alias("project_id")
    return (
        bronze.select(project_id, INGESTED_AT, inline(array(*rejected_values)))
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("project_id").alias("n_projects"),
            F.min(INGESTED_AT).alias("first_seen"),
            F.max(INGESTED_AT).alias("last_seen"),
        )
    )


def _status_change_flag(previous_status: Column) -> Column:
    """Return 1 if the status changed, else 0. The struct distinguishes a null status from a missing previous row."""
    return (~struct("status").eqNullSafe(previous_status)).cast("int")


def _aggregate_status_intervals(observations: DataFrame) -> DataFrame:
    return observations.groupBy("project_id", "spell_no", "status").agg(
        F.min("loaded_at").alias("valid_from"), count("*").alias("n_loads")
    )


def _build_intervals_with_window(observations: DataFrame) -> DataFrame:
    load_window = Window.partitionBy("project_id").orderBy("loaded_at")
    flagged = observations.withColumn(
        "opens", _status_change_flag(lag(struct("status")).over(load_window))
    )
    intervals = _aggregate_status_intervals(
        flagged.withColumn("spell_no", F.sum("opens").over(load_window))
    )
    interval_window = Window.partitionBy("project_id").orderBy("spell_no")
    return intervals.withColumn("valid_to", lead("valid_from").over(interval_window))


def _build_intervals_with_join(observations: DataFrame) -> DataFrame:
    """Build status intervals using parallel row numbering and self-joins instead of a per-project window."""
    loads = add_running_totals(
        observations, ["loaded_at"], {"load_no": lit(1)}, ["project_id"]
    )
    previous_loads = loads.selectExpr(
        "project_id", "load_no + 1 AS load_no", "struct(status) AS before"
    )
    joined = loads.join(previous_loads, ["project_id", "load_no"], "left")
    increments = {"spell_no": _status_change_flag(col("before"))}
    intervals = _aggregate_status_intervals(
        add_running_totals(joined, ["loaded_at"], increments, ["project_id"])
    )
    next_intervals = intervals.selectExpr(
        "project_id", "spell_no - 1 AS spell_no", "valid_from AS valid_to"
    )
    return intervals.join(next_intervals, ["project_id", "spell_no"], "left")


def build_status_history(records: DataFrame) -> DataFrame:
    """Build each project's status history (SCD Type 2) from the cleaned records of successive loads.

    Records are first deduplicated to one per project and load. When there are very many loads, as with streaming
    ingestion into bronze, even a single project's history is distributed across tasks.
    """
    observations = records.groupBy("project_id", "loaded_at").agg(
        F.max("status").alias("status")
    )
    use_window = (
        records.agg(approx_count_distinct("loaded_at")).first()[0] <= MAX_LOADS_PER_TASK
    )
    intervals = (
        _build_intervals_with_window(observations)
        if use_window
        else _build_intervals_with_join(observations)
    )
    return intervals.select(
        "project_id",
        col("spell_no").cast("int"),
        "status",
        "valid_from",
        "valid_to",
        "n_loads",
    )
