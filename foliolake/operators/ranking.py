"""Ranking and running totals that stay parallel on skewed data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from foliolake.runtime import checkpoint


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a ``rank`` column.

    Spark applies the rank filter within each input partition before the shuffle, so a hot key shuffles at most
    ``n`` rows per partition. This holds for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key. As in ``top_n_per_group``, each partition shuffles one row per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a ``rank`` column. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def sort_globally(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows, breaking ties by source partition ID so that identical rows are spread across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_exprs: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add an ordered cumulative sum per group for each non-null expression in ``value_exprs``.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned, summed within
    each partition, and offset by the subtotals of the preceding partitions. Rows that tie on ``order_by`` have
    no guaranteed order and are also spread across partitions.
    """
    partitioned = checkpoint(
        df.withColumn("_range", spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_range")
        .withColumn("_range", spark_partition_id())
    )
    join_key = struct(*group_by, "_range")
    names = list(value_exprs)

    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*group_by, "_range").agg(
        *(F.sum(value_exprs[name]).alias(name) for name in names)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = subtotals.select(
        join_key.alias("_piece"),
        struct(*(F.sum(name).over(offset_window).alias(name) for name in names)).alias(
            "_carried"
        ),
    ).filter(col("_carried")[names[0]].isNotNull())

    local_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: F.sum(value_exprs[name]).over(local_window)
        + coalesce(col("_carried")[name], lit(0))
        for name in names
    }
    joined = partitioned.join(broadcast(offsets), join_key == col("_piece"), "left")
    return joined.withColumns(sums).drop("_range", "_piece", "_carried")
