"""Test cleaning, features, profiling, portfolio reports and incremental loads on small handwritten datasets."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foliolake.operators import cleaning, portfolio, profiling
from foliolake.operators.cleaning import (
    FIELD_MAPPING,
    clean_records,
    coerce_numeric,
    build_status_history,
    to_silver,
)
from foliolake.operators.evidence import check_citations
from foliolake.operators.features import (
    CLASS_NAMES,
    build_features,
    build_feature_stages,
)
from foliolake.plans.transform import (
    load_checks,
    refresh_gold_by_week,
    run_transform,
    upsert_silver,
)
from foliolake.queries.projects import (
    GOLD_INCREMENTAL_REFRESH_SQL,
    SILVER_PROJECTS_UPSERT_SQL,
    commitment_quantiles,
)
from foliolake.runtime import create_local_df, materialize
from foliolake.sources import tables
from foliolake.sources.inputs import input_path, read_input
from tests.support import (
    assert_is_percentile,
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    collect_dicts,
    read_input_rows,
    get_physical_plan,
    make_input_df,
    collect_tuples,
)


def bronze(spark, *rows):
    """Build a bronze DataFrame from (id, ingestion day in June 2026, extra fields) tuples."""
    records = [
        {"id": project_id, "_ingested_at": at(f"2026-06-{day:02d}"), **fields}
        for project_id, day, fields in rows
    ]
    return make_input_df(spark, "projects_raw", records)


def silver(spark, *rows):
    defaults = {"status": "Closed", "commitment_usd": 1e6}
    return make_input_df(
        spark,
        "projects",
        [{"project_id": f"P{i}"} | defaults | row for i, row in enumerate(rows)],
    )


def test_deduplication_keeps_latest_load_and_breaks_ties_by_greatest_cleaned_row(spark):
    raw_df = bronze(
        spark,
        ("a", 1, {"status": "Proposed", "totalamt": "999"}),
        ("a", 2, {"status": "Active"}),
        ("b", 1, {"status": "Z", "totalamt": "9"}),
        ("b", 1, {"status": "A", "totalamt": "1,0"}),
        ("b", 1, {"status": "ZZ", "totalamt": "junk"}),
        ("", 3, {}),
        (None, 3, {}),
    )
    deduplicated_rows = collect_tuples(
        to_silver(raw_df), "project_id", "status", "commitment_usd"
    )
    assert_same_rows(deduplicated_rows, [("a", "Active", None), ("b", "A", 10.0)])


def test_field_mapping_is_configurable_and_validated(spark):
    raw_df = bronze(spark, ("a", 1, {"totalamt": "5"})).withColumnRenamed(
        "totalamt", "loan.total"
    )
    with pytest.raises(ValueError, match="totalamt"):
        to_silver(raw_df)
    assert collect_tuples(
        to_silver(raw_df, FIELD_MAPPING | {"commitment_usd": "loan.total"}),
        "commitment_usd",
    ) == [(5.0,)]


def test_numeric_source_fields_are_cleaned(spark):
    raw_df = bronze(spark, ("a", 1, {})).withColumns(
        {"id": lit(7), "totalamt": lit(1e8), "closingdate": lit(2031)}
    )
    assert collect_tuples(
        to_silver(raw_df), "project_id", "commitment_usd", "closing_date"
    ) == [("7", 1e8, None)]


def test_coerce_numeric_ignores_missing_columns(spark):
    df = create_local_df(spark, [("1,000", 2)], "amount string, year int")
    assert collect_dicts(coerce_numeric(df, ["amount", "year", "absent"])) == [
        {"amount": 1000.0, "year": 2.0}
    ]


def test_recurring_status_starts_new_validity_period(spark):
    statuses = [
        (1, None),
        (2, None),
        (3, "Active"),
        (3, None),
        (4, "Closed"),
        (9, "Closed"),
        (10, "Active"),
    ]
    history_df = build_status_history(
        clean_records(
            bronze(spark, *(("a", day, {"status": status}) for day, status in statuses))
        )
    )
    assert collect_tuples(
        history_df.orderBy("spell_no"), "spell_no", "status", "n_loads", "valid_to"
    ) == [
        (1, None, 2, at("2026-06-03")),
        (2, "Active", 1, at("2026-06-04")),
        (3, "Closed", 2, at("2026-06-10")),
        (4, "Active", 1, None),
    ]


def test_long_status_history_is_split_across_tasks(spark, set_option, monkeypatch):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    records_df = spark.range(6000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 50)) AS project_id",
        "timestamp_seconds(id DIV 4) AS loaded_at",
        "array(NULL, 'Active', 'Active', 'Closed')[pmod(hash(id), 4)] AS status",
    )
    expected = collect_tuples(build_status_history(records_df))
    monkeypatch.setattr(cleaning, "MAX_LOADS_PER_TASK", 100)
    split_history_df = build_status_history(records_df)
    assert "lead(" not in get_physical_plan(split_history_df)
    assert_same_rows(collect_tuples(split_history_df), expected)


def test_features_include_dropped_project_without_dates(spark):
    projects_df = silver(
        spark,
        {"status": "Dropped", "commitment_usd": 0.0, "region": ""},
        {"approval_date": date(2020, 1, 5), "closing_date": date(2020, 1, 2)},
        {"commitment_usd": None},
        *({"status": status} for status in ("Active", "closed", "Closed ", None)),
    )
    assert collect_tuples(build_features(projects_df)) == [
        ("P0", "", "Unknown", "Unknown", 0.0, 0, -1, 0, 0, 0),
        ("P1", "Unknown", "Unknown", "Unknown", 1e6, 2020, -3, 1, 1, 1),
    ]


def test_feature_funnel_shows_which_stage_filters_out_a_class(spark):
    projects_df = silver(spark, {"status": "Dropped", "commitment_usd": None}, {})
    funnel_df = profiling.feature_funnel(projects_df, build_features(projects_df))
    assert collect_tuples(
        funnel_df.filter("label = 0").orderBy("stage_no"), "stage", "n"
    ) == [
        ("status_filter", 1),
        ("derived", 1),
        ("amount_required", 0),
        ("saved", 0),
    ]


def test_completion_by_region_requires_more_than_fifty_projects(spark):
    project_counts = {"Exactly": 50, "More": 51, "Worse": 50, "Unknown": 60, None: 60}
    rows = [
        {"region": region}
        for region, count in project_counts.items()
        for _ in range(count)
    ]
    features_df = build_features(
        silver(spark, *rows, {"region": "Worse", "status": "Dropped"})
    )
    assert collect_tuples(portfolio.completion_by_region(features_df)) == [
        ("More", 51, 100.0),
        ("Worse", 51, 98.0),
    ]
    ascending_df = portfolio.completion_by_region(features_df, 0, ascending=True)
    assert collect_tuples(ascending_df, "region") == [
        ("Worse",),
        ("Exactly",),
        ("More",),
    ]


def test_dashboard_and_app_reports_differ_in_rounding_nulls_and_year_range(spark):
    projects_df = silver(
        spark,
        {
            "country": "A",
            "commitment_usd": 1.001e9,
            "approval_date": date(1969, 12, 31),
        },
        {"country": "B", "commitment_usd": 1.004e9},
        {"country": "C", "commitment_usd": None, "approval_date": date(1970, 1, 1)},
    )
    assert collect_tuples(portfolio.top_countries(projects_df), "country") == [
        ("A",),
        ("B",),
        ("C",),
    ]
    assert collect_tuples(
        portfolio.top_countries(projects_df, rank_rounded=False), "country"
    ) == [("B",), ("A",)]
    assert collect_tuples(portfolio.compute_portfolio_growth(projects_df)) == [
        (1969, 1, 1.0),
        (1970, 1, None),
    ]
    assert collect_tuples(portfolio.compute_portfolio_trend(projects_df)) == [
        (1970, 0.0)
    ]


def test_sector_filter_accepts_arbitrary_names(spark):
    sector = "Women's Health"
    projects_df = silver(
        spark,
        {"primary_sector": sector, "region": "East", "commitment_usd": 250_000.0},
        {"primary_sector": sector, "region": "West", "status": "Dropped"},
        {"primary_sector": "Roads", "region": "East"},
    )
    features_df = build_features(projects_df)
    region_rows = collect_tuples(portfolio.sector_drilldown(features_df, sector))
    assert region_rows == [
        (sector, "West", 1, 0.0, 1.0),
        (sector, "East", 1, 100.0, 0.3),
    ]
    assert collect_tuples(portfolio.lowest_region(features_df, sector), "region") == [
        ("West",)
    ]
    assert portfolio.lowest_region(features_df, "Ports").isEmpty()


def test_citations_match_only_whole_project_ids(spark):
    # Synthetic answers.
    texts = [
        "P100001, (P1000022) and P100001_",
        "xP100001 P100001x P12345 p100001",
        "P100001.",
        None,
    ]
    answers_df = create_local_df(spark, enumerate(texts), "id int, answer string")
    chunks_df = make_input_df(
        spark,
        "chunk_vectors",
        [{"project_id": "P100001"}, {"project_id": "P1000022,P100003"}, {}],
    )
    assert collect_tuples(
        check_citations(answers_df, chunks_df, "id").orderBy("id")
    ) == [
        (0, ["P100001", "P1000022"], ["P1000022"], "unsupported"),
        (1, [], [], "uncited"),
        (2, ["P100001"], [], "supported"),
        (3, [], [], "no_answer"),
    ]


def test_commitment_percentiles_are_within_error_tolerance(spark):
    amounts_by_group = defaultdict(list)
    for project in read_input_rows(data_dir("sf0.1"), "projects"):
        if project["commitment_usd"] is not None:
            amounts_by_group[project["primary_sector"], project["status"]].append(
                project["commitment_usd"]
            )
    rows = collect_dicts(commitment_quantiles(spark, data_dir("sf0.1")))
    assert len(rows) == len(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row["primary_sector"], row["status"]]
        assert row["n"] == len(amounts)
        for percentile in (25, 50, 75, 99):
            assert_is_percentile(
                row[f"p{percentile}"], amounts, percentile / 100, error=0.005
            )


def test_load_checks_scan_each_table_once(spark):
    projects_df = materialize(
        silver(spark, {}, {"status": "Dropped"}, {"status": "Active"})
    )
    checks_df = load_checks(projects_df, materialize(build_features(projects_df)))
    checks_df.collect()
    final_plan = get_physical_plan(checks_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 2


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_load_checks_match_feature_stage_row_counts(spark, copies):
    statuses = ("Closed", "Dropped", "closed", "Active", "", None)
    amounts = (None, 0.0, float("nan"))
    rows = [
        {"project_id": None, "status": s, "commitment_usd": a}
        for s in statuses
        for a in amounts
    ]
    rows = [
        *rows,
        {"project_id": "P1", "status": "Closed", "commitment_usd": 1.0},
    ] * copies
    projects_df = make_input_df(spark, "projects", rows)
    saved_df = build_features(projects_df).filter("label = 1")
    expected = [
        ("status_counts", status, None, n)
        for status, n in Counter(row["status"] for row in rows).items()
    ]
    for stage, stage_df in {
        **build_feature_stages(projects_df),
        "saved": saved_df,
    }.items():
        label_counts = Counter(label for (label,) in collect_tuples(stage_df, "label"))
        expected += [
            ("feature_funnel", stage, label, label_counts[label])
            for label in CLASS_NAMES
        ]
    checks_df = load_checks(projects_df, saved_df).filter("check != 'label_balance'")
    assert_same_rows(collect_tuples(checks_df, "check", "item", "label", "n"), expected)


def test_run_transform_writes_load_checks(spark, lake):
    raw_df = bronze(
        spark,
        ("a", 1, {"status": "Closed", "totalamt": "5"}),
        ("b", 1, {"status": "Dropped"}),
    )
    run_transform(lake, raw_df)
    run_transform(lake, raw_df.union(raw_df))
    assert (
        lake.metrics(tables.SILVER).items()
        >= {"rows": 2, "status": 2, "commitment_usd": 1, "country": 0}.items()
    )
    checks = collect_tuples(
        lake.read(tables.LOAD_CHECKS), "check", "item", "label", "n"
    )
    assert len(checks) == 11
    assert ("status_counts", "Dropped", None, 1) in checks
    assert ("label_balance", None, 1, 1) in checks
    assert ("feature_funnel", "saved", 0, 0) in checks


def test_upsert_records_change_counts_and_is_idempotent(spark, lake):
    lake.write(tables.SILVER, silver(spark, {"country": "A"}, {}, {}))
    unchanged_fields = {"status": "Closed", "totalamt": "1,000,000"}
    raw_df = bronze(
        spark, ("P0", 1, unchanged_fields), ("P1", 1, unchanged_fields), ("new", 1, {})
    )
    merged_rows = collect_tuples(upsert_silver(lake, raw_df))
    assert lake.metrics(tables.SILVER).items() >= {"inserted": 1, "updated": 1}.items()
    countries = collect_tuples(lake.read(tables.SILVER), "project_id", "country")
    assert_same_rows(
        countries, [(project_id, None) for project_id in ("P0", "P1", "P2", "new")]
    )
    assert_same_rows(collect_tuples(upsert_silver(lake, raw_df)), merged_rows)
    assert lake.metrics(tables.SILVER).items() >= {"inserted": 0, "updated": 0}.items()


def test_incremental_gold_refresh_matches_full_refresh(spark, lake):
    input_dir = data_dir("sf0.001")
    lake.register(tables.SILVER, input_path(input_dir, "projects"))
    raw_df = read_input(spark, input_dir, "projects_raw")
    for cutoff in ("2026-06-10", "2026-07-01", "2026-12-31"):
        refresh_gold_by_week(lake, raw_df.filter(col("_ingested_at") < at(cutoff)))
    version = lake.version(tables.GOLD_BY_WEEK)
    weekly_df = refresh_gold_by_week(
        lake, raw_df.filter(col("_ingested_at") < at("2026-06-10"))
    )
    assert lake.version(tables.GOLD_BY_WEEK) == version
    assert_matches_sql(weekly_df, input_dir, GOLD_INCREMENTAL_REFRESH_SQL)
    assert_same_rows(
        collect_tuples(lake.read(tables.GOLD)),
        collect_tuples(portfolio.commitments_by_sector(lake.read(tables.SILVER))),
    )


def test_gold_refresh_handles_late_arriving_and_partial_loads(spark, lake):
    input_dir = data_dir("sf0.001")
    lake.register(tables.SILVER, input_path(input_dir, "projects"))
    raw_df = read_input(spark, input_dir, "projects_raw")
    is_recent = col("_ingested_at") >= at("2026-07-01")
    in_sample = F.hash(*raw_df.columns) > 0
    for batch_filter in (
        is_recent & in_sample,
        ~is_recent & in_sample,
        ~is_recent,
        is_recent & ~in_sample,
    ):
        weekly_df = refresh_gold_by_week(lake, raw_df.filter(batch_filter))
    assert_matches_sql(weekly_df, input_dir, GOLD_INCREMENTAL_REFRESH_SQL)
    assert_matches_sql(
        lake.read(tables.SILVER),
        input_dir,
        f"SELECT * EXCLUDE change FROM ({SILVER_PROJECTS_UPSERT_SQL})",
    )


def test_second_load_in_same_week_overwrites_week_and_drops_empty_groups(spark, lake):
    projects = [{"region": "East", "commitment_usd": amount} for amount in (1e30, 1.0)]
    lake.write(tables.SILVER, silver(spark, *projects))
    refresh_gold_by_week(lake, bronze(spark, ("P0", 1, {"regionname": "North"})))
    weekly_df = refresh_gold_by_week(
        lake, bronze(spark, ("P0", 7, {"regionname": "West"}))
    )
    week_start = date(2026, 6, 1)
    assert_same_rows(
        collect_tuples(weekly_df),
        [(week_start, "East", None, 1.0, 1), (week_start, "West", None, None, 1)],
    )
