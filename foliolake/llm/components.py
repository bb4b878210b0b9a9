"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from foliolake.operators.joins import lookup_join
from foliolake.runtime import materialize_with_metrics


def _materialize_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize deduplicated edges directed toward the smaller id. Return them with the number that changed."""
    grouped_edges = edges_df.filter("a != b").groupBy(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    materialized_df, metrics = materialize_with_metrics(
        grouped_edges.agg(F.max("moved").alias("moved")), {"moved": count_if("moved")}
    )
    return materialized_df.drop("moved"), metrics["moved"]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id reachable via the edges (``a``, ``b``).

    The root (smallest id) of each component is omitted. In each iteration, a node takes its smallest neighbour as
    its parent, jumps to its grandparent, and reassigns its other edges to the parent. This pointer jumping halves
    paths until every component is a star. Iterations are materialized to shared storage; high-degree nodes are salted.
    """
    edges_df, n_changed = _materialize_edges(
        edges_df.select("a", "b", lit(True).alias("moved"))
    )
    while n_changed:
        parents_df = edges_df.groupBy("high").agg(F.min("low").alias("parent"))
        with_low_parent_df = lookup_join(
            edges_df, parents_df.toDF("low", "above"), ["low"], "high"
        )
        joined_df = lookup_join(
            with_low_parent_df, parents_df, ["high"], "low", "inner"
        )
        a = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        b = coalesce("above", "low")
        changed = (a != col("high")) | (b != col("low"))
        edges_df, n_changed = _materialize_edges(
            joined_df.select(a.alias("a"), b.alias("b"), changed.alias("moved"))
        )
    return edges_df.toDF("doc_id", "component_id")


def relabel(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids. ``df`` must also have a ``doc_id`` column."""
    joined_df = lookup_join(df, components_df.toDF(column, "_root"), [column], "doc_id")
    return joined_df.withColumn(column, coalesce("_root", column)).drop("_root")
