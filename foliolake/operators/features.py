"""Build the outcome model's feature table, with one row per finished project. No step requires a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, when, year

from foliolake.operators.cleaning import DATE_COLUMNS

UNKNOWN = "Unknown"
# The project status for each label, and the statuses that have no outcome yet.
CLASS_NAMES = {0: "Dropped", 1: "Closed"}
OPEN_STATUSES = ("Active", "Proposed")

CATEGORICAL_FEATURES = ("region", "primary_sector", "lending_instrument")
DATE_FEATURES = (
    "approval_year",
    "planned_duration_days",
    "has_approval_date",
    "has_closing_date",
)
# Dropped projects never reach approval, so any date-derived feature causes target leakage.
LEAKAGE_FREE_FEATURES = (*CATEGORICAL_FEATURES, "commitment_usd")
ALL_FEATURES = (*LEAKAGE_FREE_FEATURES, *DATE_FEATURES)

# Sentinel values used to fill nulls in each feature.
FILL_VALUES = {
    **dict.fromkeys(CATEGORICAL_FEATURES, UNKNOWN),
    "approval_year": 0,
    "planned_duration_days": -1,
}


def derive_label(
    projects: DataFrame,
    positive_status: str = CLASS_NAMES[1],
    negative_status: str = CLASS_NAMES[0],
) -> DataFrame:
    """Filter to the two given statuses and add ``label``: 1 for the positive status, 0 for the negative."""
    status = col("status")
    return projects.filter(status.isin(positive_status, negative_status)).withColumn(
        "label", when(status == positive_status, 1).otherwise(0)
    )


def add_date_features(projects: DataFrame) -> DataFrame:
    """Add the approval year and the days from approval to closing, which may be negative."""
    return projects.withColumns(
        {
            "approval_year": year("approval_date"),
            "planned_duration_days": datediff("closing_date", "approval_date"),
        }
    )


def add_presence_flags(
    df: DataFrame, columns: Iterable[str] = DATE_COLUMNS
) -> DataFrame:
    """Add a ``has_<column>`` flag for each column: 1 if non-null, otherwise 0."""
    return df.withColumns(
        {f"has_{name}": col(name).isNotNull().cast("int") for name in columns}
    )


def fill_sentinels(
    df: DataFrame, fill_values: Mapping[str, str | int] = FILL_VALUES
) -> DataFrame:
    """Fill nulls with sentinel values, skipping columns not in ``df``. Empty strings are left unchanged."""
    applicable_values = {
        name: value for name, value in fill_values.items() if name in df.columns
    }
    return df.fillna(applicable_values) if applicable_values else df


def drop_missing(
    df: DataFrame, columns: Sequence[str] = ("commitment_usd",)
) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Never require a date: that removes the entire Dropped class."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def build_feature_stages(silver: DataFrame) -> dict[str, DataFrame]:
    """Return the output of each feature pipeline stage in order, keyed by stage name."""
    labelled = derive_label(silver)
    derived = fill_sentinels(add_presence_flags(add_date_features(labelled)))
    return {
        "status_filter": labelled,
        "derived": derived,
        "amount_required": drop_missing(derived),
    }


def build_features(silver: DataFrame) -> DataFrame:
    """Return the id, eight features and label of each Closed or Dropped project with a non-null commitment."""
    return build_feature_stages(silver)["amount_required"].select(
        "project_id", *ALL_FEATURES, "label"
    )
