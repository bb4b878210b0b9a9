"""Build the silver, gold and feature tables from bronze, by full rebuild or incremental merge."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, current_date, lit, when

from foliolake.functions.dates import utc_week_start
from foliolake.operators.cleaning import (
    FIELD_MAPPING,
    classify_changes,
    clean_records,
    latest_records,
    to_silver,
)
from foliolake.operators.features import build_features
from foliolake.operators.portfolio import commitments_by_sector, commitments_by_week
from foliolake.operators.profiling import (
    feature_funnel,
    non_null_count_exprs,
    label_balance,
    count_by_status_and_has_amount,
    value_counts,
)
from foliolake.plans.merging import merge_into
from foliolake.runtime import in_parallel, materialize
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse


def build_silver(
    lake: Lakehouse, bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Rebuild silver from bronze, recording each column's non-null count in the table history."""
    silver = to_silver(bronze, mapping)
    return lake.write(tables.SILVER, silver, non_null_count_exprs(silver))


def build_gold(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Rebuild gold from silver."""
    return lake.write(tables.GOLD, commitments_by_sector(silver))


def build_feature_table(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Rebuild the feature table from silver."""
    return lake.write(tables.FEATURES, build_features(silver))


def load_checks(silver: DataFrame, features: DataFrame) -> DataFrame:
    """Return status counts, label balance and the feature funnel in one table, identified by the ``check`` column.

    The three checks share their aggregations, so silver and the feature table are each scanned once.
    """
    per_status = value_counts(
        count_by_status_and_has_amount(silver), "status", weight="n"
    )
    statuses = per_status.selectExpr("'status_counts' AS check", "status AS item", "n")
    balance = label_balance(features).selectExpr(
        "'label_balance' AS check", "label", "n", "pct"
    )
    funnel = feature_funnel(silver, features).selectExpr(
        "'feature_funnel' AS check", "stage AS item", "label", "n"
    )
    return statuses.unionByName(balance, allowMissingColumns=True).unionByName(
        funnel, allowMissingColumns=True
    )


def run_transform(
    lake: Lakehouse, bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> None:
    """Rebuild silver, gold and the feature table from bronze, and write the post-load data quality checks."""
    silver = build_silver(lake, bronze, mapping)

    def write_features_and_checks() -> None:
        lake.write(
            tables.LOAD_CHECKS, load_checks(silver, build_feature_table(lake, silver))
        )

    in_parallel(
        lake.spark, [lambda: build_gold(lake, silver), write_features_and_checks]
    )


def upsert_silver(
    lake: Lakehouse, bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Upsert new loads into silver by ``project_id``, replacing the entire row on a match.

    Also writes each project's change type and records insert and update counts in the table history.
    """
    change = col("change")
    count_exprs = {
        change_type: count_if(change == change_type)
        for change_type in ("inserted", "updated")
    }
    silver = lake.read(tables.SILVER)
    classified = classify_changes(
        latest_records(clean_records(bronze, mapping)).select(silver.columns), silver
    )
    changes = lake.write(tables.SILVER_CHANGES, classified, count_exprs).filter(
        change != "unchanged"
    )
    write_metrics = lake.metrics(tables.SILVER_CHANGES)
    change_counts = {
        change_type: write_metrics[change_type] for change_type in count_exprs
    }
    return merge_into(
        lake,
        tables.SILVER,
        changes.drop("change"),
        ["project_id"],
        metrics=change_counts,
    )


def _get_latest_weekly_records(
    lake: Lakehouse, bronze: DataFrame, mapping: Mapping[str, str]
) -> DataFrame:
    """Return the latest record per project and UTC week from applied loads and ``bronze``, with an ``is_new`` flag."""
    keys = ["project_id", "week_start"]
    records = clean_records(bronze, mapping).withColumn(
        "week_start", utc_week_start("loaded_at")
    )
    incoming = latest_records(records, keys)
    if not lake.exists(tables.WEEKLY_LOADS):
        return incoming.withColumn("is_new", lit(True))
    applied = lake.read(tables.WEEKLY_LOADS)
    new_records = incoming.subtract(applied).withColumn("is_new", lit(True))
    return latest_records(
        new_records.union(applied.withColumn("is_new", lit(False))), keys
    )


def refresh_gold_by_week(
    lake: Lakehouse, bronze: DataFrame, mapping: Mapping[str, str] = FIELD_MAPPING
) -> DataFrame:
    """Merge loads into silver and return a snapshot of gold as of the end of each UTC week.

    Loads may be late, partial, out of order or duplicated. Applied records are tracked per project and week, and
    gold is recomputed from the earliest changed week. The applied loads table is committed last, so an interrupted
    run is safe to retry.
    """
    if not lake.exists(tables.SILVER_BEFORE_LOADS):
        lake.register(tables.SILVER_BEFORE_LOADS, lake.location(tables.SILVER))
    baseline = lake.read(tables.SILVER_BEFORE_LOADS)
    week = col("week_start")
    loads = materialize(_get_latest_weekly_records(lake, bronze, mapping))
    weeks, first_changed = loads.agg(
        collect_set(week), F.min(when(col("is_new"), week))
    ).first()
    existing = commitments_by_sector(
        baseline.limit(0).withColumn("week_start", current_date()), ["week_start"]
    )
    if lake.exists(tables.GOLD_BY_WEEK):
        existing = lake.read(tables.GOLD_BY_WEEK)
    if first_changed is None:
        return existing

    prior_records = latest_records(loads.filter(week < first_changed)).select(
        baseline.columns
    )
    snapshot = baseline.join(prior_records, "project_id", "anti").unionByName(
        prior_records
    )
    rebuilt = commitments_by_week(
        snapshot,
        loads.filter(week >= first_changed),
        [w for w in weeks if w >= first_changed],
    )
    updates = latest_records(loads).filter("is_new").select(baseline.columns)
    weekly_gold, _ = in_parallel(
        lake.spark,
        [
            lambda: lake.write(
                tables.GOLD_BY_WEEK,
                existing.filter(week < first_changed).unionByName(rebuilt),
            ),
            lambda: build_gold(
                lake, merge_into(lake, tables.SILVER, updates, ["project_id"])
            ),
        ],
    )
    lake.write(tables.WEEKLY_LOADS, loads.drop("is_new"))
    return weekly_gold
