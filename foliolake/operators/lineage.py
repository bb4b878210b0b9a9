"""Compute table lineage: direct and transitive upstream dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from foliolake.operators.joins import lookup_join
from foliolake.runtime import repartition_if_small, materialize_with_metrics

# Up to this many paths, a self-join is cheap regardless of graph density.
FEW_PATHS = 50_000
# The graph is treated as chain-like while each level of depth adds at most this many paths per edge.
CHAIN_GROWTH = 2


def extract_lineage_edges(writes: DataFrame) -> DataFrame:
    """Return a (``table_name``, ``upstream_table``) edge for each source table of each write."""
    return writes.select("table_name", explode("source_tables").alias("upstream_table"))


def _materialize_shortest_paths(
    paths: DataFrame, depth: int
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the shortest path per table pair and return it with ``paths`` and ``at_full_depth`` counts."""
    shortest_paths = (
        paths.filter("table_name != upstream_table")
        .groupBy("table_name", "upstream_table")
        .agg(F.min("hops").alias("hops"))
    )
    return materialize_with_metrics(
        shortest_paths,
        {"paths": count("*"), "at_full_depth": count_if(col("hops") == depth)},
    )


def compute_upstream_closure(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure of the lineage graph, with the minimum ``hops`` for each table pair.

    Any longer shortest path starts with one of exactly the current depth, so each iteration extends only that
    frontier. In chain-like graphs it is joined to all known paths, which doubles the depth: a chain of 1,000
    tables takes ten iterations. In dense graphs this would produce too many redundant paths per pair, so the
    step size stops growing. Each iteration is materialized, and cycles terminate because they never yield a
    shorter path.
    """
    closure, metrics = _materialize_shortest_paths(edges.withColumn("hops", lit(1)), 1)
    n_edges = metrics["paths"]
    depth = 1
    step_paths = closure
    step_size = 1
    while metrics["at_full_depth"]:
        if metrics["paths"] <= max(FEW_PATHS, CHAIN_GROWTH * depth * n_edges):
            step_paths, step_size = closure, depth
        frontier = closure.filter(col("hops") == depth).selectExpr(
            "table_name", "upstream_table AS via"
        )
        extensions = step_paths.selectExpr(
            "table_name AS via", "upstream_table", f"hops + {depth} AS hops"
        )
        if metrics["paths"] > FEW_PATHS:
            frontier = repartition_if_small(frontier)
        extended_paths = lookup_join(
            frontier, extensions, ["via"], spread_by="table_name", how="inner"
        )
        depth += step_size
        closure, metrics = _materialize_shortest_paths(
            closure.unionByName(extended_paths.drop("via")), depth
        )
    return closure
