"""Cluster chunks by topic and build an inverted file (IVF) index for approximate nearest neighbour search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from foliolake.functions.numbers import hash_to_unit_interval
from foliolake.functions.vectors import EMBEDDING_WIDTH
from foliolake.operators.clustering import (
    MAX_CLUSTERS,
    assign_clusters,
    fit_clusters,
    find_nearest_clusters,
)
from foliolake.operators.retrieval import TOP_K, retrieve_top_k
from foliolake.runtime import checkpoint, in_parallel
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse

VECTOR_SCHEMA = "chunk_id string, project_id string, embedding array<float>, cell int"
MIN_CLUSTERS = 32
# Clustering has converged when at most this fraction of the vectors would be reassigned.
MAX_REASSIGNED_FRACTION = 0.05
# Approximate number of chunks sampled as queries to measure how exact neighbours spread across clusters.
CALIBRATION_QUERIES = 64
TARGET_RECALL = 0.97
# Real questions are further from their nearest chunks than sampled chunks are, so calibration uses more neighbours.
CALIBRATION_NEIGHBOURS = 4 * TOP_K


def build_topic_map(
    lake: Lakehouse, index: DataFrame, n_cells: int = 32, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Cluster the chunks by embedding, write the centroids and cluster assignments, and return the assignments."""
    clusters = fit_clusters(index, n_cells, width=width)
    assignments, _ = in_parallel(
        lake.spark,
        [
            lambda: lake.write(
                tables.CHUNK_CELLS,
                assign_clusters(index.select("chunk_id", "embedding"), clusters),
            ),
            lambda: lake.write(tables.CELL_CENTROIDS, clusters.to_frame(lake.spark)),
        ],
    )
    return assignments


def _repartition_by_cluster(
    assignments: DataFrame, centroids: DataFrame, avg_size: int
) -> DataFrame:
    """Repartition by cluster for writing, salting skewed clusters into one bucket per ``avg_size`` rows."""
    buckets = centroids.select(
        "cell", greatest(floor(col("n_chunks") / avg_size), lit(1)).alias("piece")
    )
    # Safe to broadcast: one row per cluster, so at most MAX_CLUSTERS rows.
    with_buckets = assignments.join(broadcast(buckets), "cell", "left")
    salted = with_buckets.withColumn("piece", pmod(xxhash64("chunk_id"), "piece"))
    return salted.hint("rebalance", "cell", "piece").drop("piece")


def _calibrate_probe_count(
    vectors: DataFrame, n_vectors: int, centroids: DataFrame, width: int
) -> int:
    """Estimate how many clusters to probe to reach ``TARGET_RECALL``, using sampled chunks as queries."""
    sample = vectors.filter(
        hash_to_unit_interval("chunk_id") * n_vectors <= CALIBRATION_QUERIES
    )
    queries = sample.selectExpr("chunk_id AS question_id", "embedding")
    queries = checkpoint(
        find_nearest_clusters(queries.hint("rebalance"), centroids, MAX_CLUSTERS, width)
    )
    nearest = retrieve_top_k(
        queries, vectors, CALIBRATION_NEIGHBOURS + 1, carry=["cell"], width=width
    )
    neighbours = nearest.filter("question_id != chunk_id")
    joined = neighbours.join(
        queries.selectExpr("question_id", "cell AS best_first"), "question_id"
    )
    return (
        joined.agg(
            percentile_approx(expr("array_position(best_first, cell)"), TARGET_RECALL)
        ).first()[0]
        or 1
    )


def build_search_index(
    lake: Lakehouse,
    index: DataFrame,
    width: int = EMBEDDING_WIDTH,
    n_cells: int | None = None,
) -> None:
    """Write the valid vectors partitioned by cluster, and the centroids used to route queries.

    The cluster count defaults to twice the square root of the vector count, and centroids are refined on all vectors.
    The probe count is calibrated on the data, so poorly clustered vectors slow searches down rather than reduce recall.
    """
    n_cells = n_cells or min(
        max(2 * math.isqrt(index.count()), MIN_CLUSTERS), MAX_CLUSTERS
    )
    clusters = fit_clusters(index, n_cells, MAX_REASSIGNED_FRACTION, width=width)
    assignments = assign_clusters(
        index.select("chunk_id", "project_id", "embedding"), clusters, keep_vectors=True
    )
    centroids = clusters.to_frame(lake.spark)
    n_vectors = int(clusters.sizes.sum())
    repartitioned = _repartition_by_cluster(
        assignments.drop("distance"), centroids, max(n_vectors // n_cells, 1)
    )
    vectors = lake.write(tables.SEARCH_VECTORS, repartitioned, partition_by=["cell"])
    probes = _calibrate_probe_count(vectors, n_vectors, centroids, width)
    path = lake.location(tables.SEARCH_VECTORS)
    lake.write(
        tables.SEARCH_CELLS, centroids, progress={"probes": probes, "vectors": path}
    )


def search_stored_index(
    lake: Lakehouse,
    questions: DataFrame,
    k: int = TOP_K,
    probes: int | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Return the top ``k`` chunks from each question's ``probes`` nearest clusters, with exact scores.

    Partition pruning skips all other clusters.
    """
    metadata = lake.progress(tables.SEARCH_CELLS)
    centroids = lake.read(tables.SEARCH_CELLS)
    n_probes = max(probes or metadata["probes"], k)
    routed = checkpoint(
        find_nearest_clusters(
            questions.select("question_id", "embedding"), centroids, n_probes, width
        )
    )
    probed_clusters = [
        row["cell"]
        for row in routed.select(explode("cell").alias("cell")).distinct().collect()
    ]
    # Read the vectors that match these centroids, even if a rebuild has already published a newer version.
    all_vectors = lake.spark.read.schema(VECTOR_SCHEMA).parquet(metadata["vectors"])
    vectors = all_vectors.filter(col("cell").isin(probed_clusters))
    return retrieve_top_k(routed, vectors, k, within="cell", width=width)
