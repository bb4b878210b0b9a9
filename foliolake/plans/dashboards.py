"""Precomputed aggregates for the dashboard and web app, so that neither has to load a full table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from foliolake.operators.features import build_features
from foliolake.operators.portfolio import (
    completion_by_region,
    compute_portfolio_growth,
    compute_portfolio_trend,
    top_countries,
    top_sectors_per_region,
)
from foliolake.operators.profiling import distinct_values, row_counts
from foliolake.plans.transform import build_feature_table, build_gold
from foliolake.runtime import in_parallel
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse


def refresh_dashboard(lake: Lakehouse, silver: DataFrame) -> dict[str, DataFrame]:
    """Overwrite gold, the feature table and the four ``gold.widget_<name>`` tables from the same silver snapshot."""
    widget_builders = {
        "top_sectors": lambda: top_sectors_per_region(build_gold(lake, silver)),
        "top_countries": lambda: top_countries(silver),
        "growth": lambda: compute_portfolio_growth(silver),
        "completion": lambda: completion_by_region(build_feature_table(lake, silver)),
    }

    def write_widget(name: str) -> tuple[str, DataFrame]:
        return name, lake.write(f"gold.widget_{name}", widget_builders[name]())

    return dict(
        in_parallel(
            lake.spark, [partial(write_widget, name) for name in widget_builders]
        )
    )


def refresh_app_panels(lake: Lakehouse, silver: DataFrame) -> DataFrame:
    """Overwrite the app's panels: one row per ``panel`` and ``item``, with a count ``n``, a ``figure`` or both.

    Unlike the dashboard, the app includes every region regardless of size, ranks countries by their unrounded
    total, and reports years without amounts as 0.
    """
    features = build_features(silver)
    panels = [
        completion_by_region(features, more_than=0, ascending=True).selectExpr(
            "'completion' AS panel",
            "region AS item",
            "n_projects AS n",
            "completion_rate_pct AS figure",
        ),
        row_counts({"projects": silver, "feature_rows": features}).selectExpr(
            "'headline' AS panel", "table_name AS item", "n_rows AS n"
        ),
        top_countries(silver, rank_rounded=False).selectExpr(
            "'countries' AS panel",
            "country AS item",
            "total_commitment_billions AS figure",
        ),
        compute_portfolio_trend(silver).selectExpr(
            "'trend' AS panel",
            "string(approval_year) AS item",
            "total_commitment_billions AS figure",
        ),
        distinct_values(features, "primary_sector").selectExpr(
            "'sectors' AS panel", "primary_sector AS item"
        ),
    ]
    return lake.write(
        tables.APP_PANELS,
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), panels),
    )
