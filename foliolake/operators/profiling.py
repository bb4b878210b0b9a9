"""Post-load data profiling: row counts, completeness, class balance and percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
)

from foliolake.functions.numbers import percent, sum_or_zero
from foliolake.operators.features import CLASS_NAMES
from foliolake.runtime import quoted

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def non_null_count_exprs(
    df: DataFrame, columns: Sequence[str] | None = None
) -> dict[str, Column]:
    """Return a non-null count expression for each of ``columns``, defaulting to all columns."""
    return {name: count(quoted(name)) for name in columns or df.columns}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    counts = [
        df.agg(lit(name).alias("table_name"), count("*").alias("n_rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def profile_non_null_counts(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``column_name``, ``n_rows`` and the non-null count ``n_filled`` per selected column, in a single scan."""
    count_exprs = non_null_count_exprs(df, columns)
    counts = df.agg(
        count("*").alias("n_rows"),
        map_from_arrays(lit(list(count_exprs)), array(*count_exprs.values())).alias(
            "filled"
        ),
    )
    column_counts = counts.select(
        "n_rows", explode("filled").alias("column_name", "n_filled")
    )
    return column_counts.select("column_name", "n_rows", "n_filled")


def value_counts(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    """Return the count ``n`` of each value in ``column``, including null, most frequent first.

    For pre-aggregated input, ``weight`` names the count column to sum.
    """
    count_expr = F.sum(weight) if weight else count("*")
    return df.groupBy(column).agg(count_expr.alias("n")).orderBy(desc("n"), column)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``, sorted."""
    return df.select(column).dropna().distinct().orderBy(column)


def completeness_by_status(
    silver: DataFrame, exclude: Sequence[str] = (CLASS_NAMES[1],)
) -> DataFrame:
    """Count projects and their non-null approval dates and commitments per non-null status not in ``exclude``."""
    status = col("status")
    return (
        silver.filter(status.isNotNull() & ~status.isin(*exclude))
        .groupBy("status")
        .agg(
            count("*").alias("total"),
            count("approval_date").alias("has_approval_date"),
            count("commitment_usd").alias("has_commitment"),
        )
    )


def label_balance(features: DataFrame) -> DataFrame:
    """Return each label's count ``n`` and percentage ``pct``. The unpartitioned window holds one row per label."""
    counts = features.groupBy("label").agg(count("*").alias("n"))
    return counts.withColumn(
        "pct", percent(col("n"), F.sum("n").over(Window.partitionBy()))
    )


def count_by_status_and_has_amount(silver: DataFrame) -> DataFrame:
    """Return the project count ``n`` by ``status`` and ``has_amount``, the feature table's two filter criteria."""
    has_amount = col("commitment_usd").isNotNull().alias("has_amount")
    return silver.groupBy("status", has_amount).agg(count("*").alias("n"))


def feature_funnel(silver: DataFrame, saved_features: DataFrame) -> DataFrame:
    """Count rows per label after each feature pipeline stage and in ``saved_features``, including zero counts.

    All counts are sums over ``count_by_status_and_has_amount`` and ``label_balance``, so each table is scanned
    once, even in a query that also reports those aggregates.
    """

    def build_stage_counts(
        stage: str, stage_number: int, label_conditions: Mapping[int, Column]
    ) -> list[Column]:
        stage_fields = lit(stage).alias("stage"), lit(stage_number).alias("stage_no")
        return [
            struct(
                *stage_fields,
                lit(label).alias("label"),
                sum_or_zero(when(condition, col("n"))).alias("n"),
            )
            for label, condition in label_conditions.items()
        ]

    status_conditions = {
        label: col("status") == status for label, status in CLASS_NAMES.items()
    }
    amount_conditions = {
        label: condition & col("has_amount")
        for label, condition in status_conditions.items()
    }
    pipeline_counts = [
        *build_stage_counts("status_filter", 1, status_conditions),
        *build_stage_counts("derived", 2, status_conditions),
        *build_stage_counts("amount_required", 3, amount_conditions),
    ]
    saved_counts = build_stage_counts(
        "saved", 4, {label: col("label") == label for label in CLASS_NAMES}
    )
    counts = (
        count_by_status_and_has_amount(silver)
        .agg(array(*pipeline_counts).alias("lines"))
        .union(label_balance(saved_features).agg(array(*saved_counts)))
    )
    return counts.select(inline("lines"))


def profile_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    percentiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact count ``n``, exact ``maximum`` and named approximate percentiles of non-null values per group.

    The percentiles use mergeable sketches, so no task holds all of a group's values. Each estimate is a value
    that occurs in the data.
    """
    estimates = percentile_approx(
        column, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    group_stats = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by)
        .agg(
            count("*").alias("n"),
            F.max(column).alias("maximum"),
            estimates.alias("estimates"),
        )
    )
    percentile_columns = {
        name: col("estimates")[index] for index, name in enumerate(percentiles)
    }
    return group_stats.withColumns(percentile_columns).drop("estimates")
