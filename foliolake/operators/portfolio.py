"""Portfolio reports over the silver, gold and feature tables.

Each report starts with an aggregation that Spark partially computes within each partition, so a dominant
country or region does not cause skew. Ranking runs only on the aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lead, lit, struct, year

from foliolake.functions.numbers import billions, percent, rounded_ratio
from foliolake.operators.features import UNKNOWN
from foliolake.operators.joins import lookup_join
from foliolake.operators.ranking import top_n_per_group, top_n_rows

GOLD_KEYS = ("region", "primary_sector")


def commitments_by_sector(
    silver: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Build the gold table: total commitment and project count per region and sector, including null keys."""
    return silver.groupBy(*extra_keys, *GOLD_KEYS).agg(
        F.sum("commitment_usd").alias("total_commitment_usd"),
        count("*").alias("project_count"),
    )


def with_sector_totals(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Add ``sector_commitment_usd`` and ``sector_project_count`` by joining to gold on region and sector."""
    # Wrap the keys in a struct to make the join null-safe.
    join_key = struct(*GOLD_KEYS).alias("_group")
    totals = gold.select(join_key, "total_commitment_usd", "project_count")
    totals = totals.toDF("_group", "sector_commitment_usd", "sector_project_count")
    return lookup_join(
        silver.select("*", join_key), totals, ["_group"], spread_by="project_id"
    ).drop("_group")


def commitments_by_week(
    silver: DataFrame, updates: DataFrame, weeks: Sequence[date]
) -> DataFrame:
    """Return a gold snapshot for each of ``weeks``, applying ``updates`` as upserts to ``silver``.

    ``updates`` has one row per project and ``week_start``. Project versions are aggregated by validity
    interval, and only those aggregates are exploded into weeks. This scans silver once for any number of
    weeks and never subtracts amounts, which would accumulate rounding errors.
    """
    first_updates = updates.groupBy("project_id").agg(
        F.min("week_start").alias("until")
    )
    initial_versions = silver.join(first_updates, "project_id", "left").withColumn(
        "since", lit(min(weeks))
    )
    next_update_week = lead("week_start").over(
        Window.partitionBy("project_id").orderBy("week_start")
    )
    updated_versions = updates.withColumns(
        {"since": col("week_start"), "until": next_update_week}
    )

    columns = ["since", "until", *GOLD_KEYS, "commitment_usd"]
    interval_totals = commitments_by_sector(
        initial_versions.select(columns).unionByName(updated_versions.select(columns)),
        ["since", "until"],
    )
    return (
        interval_totals.withColumn("week_start", explode(lit(list(weeks))))
        .filter("week_start >= since AND (until IS NULL OR week_start < until)")
        .groupBy("week_start", *GOLD_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_commitment_usd", "project_count")
            )
        )
    )


def top_sectors_per_region(gold: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` sectors by commitment in each region, breaking ties by name."""
    non_null_groups = gold.filter("region IS NOT NULL AND primary_sector IS NOT NULL")
    top_sectors = top_n_per_group(
        non_null_groups, ["region"], [desc("total_commitment_usd"), "primary_sector"], n
    )
    return top_sectors.orderBy("region", "rank")


def top_countries(
    silver: DataFrame, n: int = 15, rank_rounded: bool = True
) -> DataFrame:
    """Return the top ``n`` countries by commitment, in billions, breaking ties by name.

    The dashboard ranks by the rounded total and counts every project. The app (``rank_rounded=False``)
    ranks by the exact total and excludes projects with a null commitment.
    """
    predicate = (
        "country IS NOT NULL"
        if rank_rounded
        else "country IS NOT NULL AND commitment_usd IS NOT NULL"
    )
    totals = (
        silver.filter(predicate)
        .groupBy("country")
        .agg(count("*").alias("projects"), F.sum("commitment_usd").alias("total"))
        .withColumn("total_commitment_billions", billions(col("total")))
    )
    sort_column = "total_commitment_billions" if rank_rounded else "total"
    return top_n_rows(totals, [desc(sort_column), "country"], n).drop("total")


def compute_portfolio_growth(silver: DataFrame) -> DataFrame:
    """Return the project count and commitment in billions per approval year; the total is null without amounts."""
    return (
        silver.filter("approval_date IS NOT NULL")
        .groupBy(year("approval_date").alias("approval_year"))
        .agg(
            count("*").alias("projects_approved"),
            billions(F.sum("commitment_usd")).alias("total_commitment_billions"),
        )
        .orderBy("approval_year")
    )


def compute_portfolio_trend(
    silver: DataFrame, start_year: int = 1970, end_year: int = 2026
) -> DataFrame:
    """Return commitment in billions per approval year for the app's growth chart.

    The year range is inclusive. A year whose commitments are all null has a total of 0.
    """
    projects_in_range = silver.filter(
        col("approval_date").between(date(start_year, 1, 1), date(end_year, 12, 31))
    )
    return (
        compute_portfolio_growth(projects_in_range)
        .drop("projects_approved")
        .fillna({"total_commitment_billions": 0.0})
    )


def aggregate_regional_outcomes(
    features: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Return finished and closed project counts and total commitment per known region. All rates derive from these."""
    return (
        features.filter(col("region") != UNKNOWN)
        .groupBy(*extra_keys, "region")
        .agg(
            count("*").alias("n_projects"),
            F.sum("label").alias("n_closed"),
            F.sum("commitment_usd").alias("total_commitment_usd"),
        )
    )


def _completion_rate() -> Column:
    return percent(col("n_closed"), col("n_projects")).alias("completion_rate_pct")


def _aggregate_sector_outcomes(features: DataFrame, sector: str | None) -> DataFrame:
    sector_features = (
        features if sector is None else features.filter(col("primary_sector") == sector)
    )
    return aggregate_regional_outcomes(sector_features, ["primary_sector"])


def completion_by_region(
    features: DataFrame, more_than: int = 50, ascending: bool = False
) -> DataFrame:
    """Return the percentage of finished projects that closed, for regions whose count exceeds ``more_than``."""
    return (
        aggregate_regional_outcomes(features)
        .filter(col("n_projects") > more_than)
        .select("region", "n_projects", _completion_rate())
        .orderBy(["completion_rate_pct", "region"], ascending=[ascending, True])
    )


def sector_drilldown(features: DataFrame, sector: str | None = None) -> DataFrame:
    """Return completion rate and mean commitment in millions per region, lowest rate first, for one or all sectors."""
    mean_millions = rounded_ratio(
        col("total_commitment_usd"), col("n_projects") * 1e6, 1
    )
    metrics = [
        "n_projects",
        _completion_rate(),
        mean_millions.alias("avg_commitment_musd"),
    ]
    region_stats = _aggregate_sector_outcomes(features, sector).select(
        "primary_sector", "region", *metrics
    )
    return region_stats.orderBy("primary_sector", "completion_rate_pct", "region")


def lowest_region(features: DataFrame, sector: str | None = None) -> DataFrame:
    """Return the region with the lowest unrounded completion rate in each sector, breaking ties by name.

    ``sector_projects`` and ``sector_regions`` count the projects and regions included in the comparison.
    """
    rate = (col("n_closed") / col("n_projects")).alias("rate")
    sector_stats = (
        _aggregate_sector_outcomes(features, sector)
        .groupBy("primary_sector")
        .agg(
            F.min(struct(rate, "region", "n_projects", _completion_rate())).alias(
                "lowest"
            ),
            F.sum("n_projects").alias("sector_projects"),
            count("*").alias("sector_regions"),
        )
    )
    return sector_stats.select(
        "primary_sector", "lowest.*", "sector_projects", "sector_regions"
    ).drop("rate")
