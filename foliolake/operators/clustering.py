"""K-means clustering of unit vectors, used for topic mapping and search index partitioning.

Each iteration is one Spark job in which tasks compute partial sums per cluster. Unlike ``pyspark.ml``'s k-means,
convergence is based on the fraction of reassigned rows, which avoids most iterations, and initialization samples
by vector hash, so the clustering doesn't depend on input partitioning.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foliolake.functions.numbers import hash_to_unit_interval
from foliolake.functions.vectors import EMBEDDING_WIDTH, is_searchable
from foliolake.operators.matrices import (
    BLOCK_ROWS,
    as_matrix,
    to_list_array,
    row_norms,
    iter_vector_blocks,
)
from foliolake.operators.ranking import deduplicate
from foliolake.runtime import extend_schema

log = logging.getLogger(__name__)

# Limits on collected and broadcast data: a 64 MB sample and 32 MB of centroids at 1,024 dimensions.
MAX_CLUSTERS = 4096
MAX_INIT_SAMPLE_SIZE = 16_384
INIT_SAMPLES_PER_CLUSTER = 32
INIT_TRIALS = 32
INIT_ITERATIONS = 10
# Each task emits a partial sum per cluster, so it should read at least this many vectors per cluster.
VECTORS_PER_PARTIAL_SUM = 64
# Centroids within this tolerance of the nearest are tied and the lowest index is used, so floating-point error
# cannot assign identical vectors to different clusters.
TIE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ClusterModel:
    """Fitted k-means model. ``anchors`` are the centroids used for assignment; ``means`` are the cluster means."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return ``cell``, ``n_chunks`` and ``mean`` for each non-empty cluster."""
        ids = np.flatnonzero(self.sizes).astype(np.int32)
        table = pa.table(
            {
                "cell": ids,
                "n_chunks": self.sizes[ids],
                "mean": to_list_array(self.means[ids]),
            }
        )
        return spark.createDataFrame(table)


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    scores = unit_vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2
    return (scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE).argmax(axis=1)


def _accumulate_cluster_sums(
    sums: np.ndarray, unit_vectors: np.ndarray, labels: np.ndarray
) -> None:
    for label in np.unique(labels):
        sums[label] += unit_vectors[labels == label].sum(axis=0)


def _sample_init_vectors(
    vectors: DataFrame, n_rows: int, size: int, width: int
) -> np.ndarray:
    """Sample up to ``size`` distinct vectors with the lowest hashes and normalize them to unit length.

    Only a narrow hash range is shuffled. The range is widened if duplicates and invalid vectors leave too few rows.
    """
    hashed = vectors.withColumn("draw", hash_to_unit_interval("embedding"))
    sample_fraction = 2 * size / max(n_rows, 1)
    while True:
        candidates = hashed.filter(
            (col("draw") <= sample_fraction) & is_searchable(col("embedding"), width)
        )
        sample = (
            deduplicate(candidates, ["draw"], ["draw"])
            .orderBy("draw")
            .limit(size)
            .toArrow()
        )
        if sample.num_rows == size or sample_fraction >= 1:
            break
        sample_fraction *= 16
    matrix = as_matrix(sample["embedding"], width)
    return matrix / row_norms(matrix)[:, None]


def _init_centroids(sample: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Initialize well-separated centroids (k-means++) and refine them with Lloyd iterations on the sample."""
    rng = np.random.default_rng(seed)
    centroids, sq_distances = sample[:0], np.full(len(sample), 4.0)
    while len(centroids) < n_clusters and sq_distances.any():
        count = min(
            math.ceil(n_clusters / INIT_TRIALS),
            n_clusters - len(centroids),
            np.count_nonzero(sq_distances),
        )
        new_centroids = sample[
            rng.choice(
                len(sample), count, replace=False, p=sq_distances / sq_distances.sum()
            )
        ]
        sq_distances = np.minimum(
            sq_distances, 2 - 2 * (sample @ new_centroids.T).max(axis=1)
        )
        sq_distances[sq_distances < 10 * TIE_TOLERANCE] = 0
        centroids = np.vstack([centroids, new_centroids])
    blocks = np.array_split(sample, math.ceil(len(sample) / BLOCK_ROWS))
    for _ in range(INIT_ITERATIONS):
        labels = np.concatenate(
            [_find_nearest_centroids(block, centroids) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        _accumulate_cluster_sums(sums, sample, labels)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _run_kmeans_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray | None
) -> tuple[ClusterModel, int]:
    """Assign all vectors to ``centroids``; return the model and the number reassigned since ``previous_centroids``."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        (centroids, previous_centroids)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current, previous = centroids_bc.value
        sums = np.zeros_like(current)
        sizes = np.zeros(len(current), np.int64)
        reassigned = np.zeros(len(current), np.int64)
        for _, matrix, norms in iter_vector_blocks(batches, current.shape[1]):
            unit_vectors = matrix / norms[:, None]
            labels = _find_nearest_centroids(unit_vectors, current)
            _accumulate_cluster_sums(sums, unit_vectors, labels)
            sizes += np.bincount(labels, minlength=len(current))
            if previous is not None:
                reassigned += np.bincount(
                    labels[labels != _find_nearest_centroids(unit_vectors, previous)],
                    minlength=len(current),
                )
        ids = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cell": ids,
                "size": sizes[ids],
                "moved": reassigned[ids],
                "sum": to_list_array(sums[ids]),
            }
        )

    totals = (
        vectors.mapInArrow(
            compute_partial_sums,
            "cell bigint, size bigint, moved bigint, sum array<double>",
        )
        .groupBy("cell")
        .agg(
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
            vector_to_array(Summarizer.sum(array_to_vector(col("sum")))).alias("sum"),
        )
        .toArrow()
    )
    centroids_bc.unpersist()
    ids = totals["cell"].to_numpy()
    means = centroids.copy()
    sizes = np.zeros(len(centroids), np.int64)
    sizes[ids] = totals["size"].to_numpy()
    means[ids] = as_matrix(totals["sum"], centroids.shape[1]) / sizes[ids, None]
    return ClusterModel(centroids, means, sizes), int(totals["moved"].to_numpy().sum())


def fit_clusters(
    index: DataFrame,
    n_clusters: int = 32,
    tolerance: float = 0.015,
    max_passes: int = 100,
    seed: int = 42,
    width: int = EMBEDDING_WIDTH,
) -> ClusterModel:
    """Fit k-means on the valid vectors until at most a ``tolerance`` fraction are closer to another cluster's mean.

    A bounded sample is used only to initialize the centroids; every later iteration covers all vectors. Logs a
    warning if ``max_passes`` is reached before convergence.
    """
    if not 1 <= n_clusters <= MAX_CLUSTERS:
        raise ValueError(
            f"The number of cells must lie from 1 to {MAX_CLUSTERS}, not {n_clusters}"
        )
    n_rows = index.count()
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    vectors = index.select("embedding").coalesce(
        max(n_cores, n_rows // (VECTORS_PER_PARTIAL_SUM * n_clusters))
    )
    sample = _sample_init_vectors(
        vectors,
        n_rows,
        min(INIT_SAMPLES_PER_CLUSTER * n_clusters, MAX_INIT_SAMPLE_SIZE),
        width,
    )
    if not len(sample):
        return ClusterModel(sample, sample, np.zeros(0, np.int64))
    model, _ = _run_kmeans_iteration(
        vectors, _init_centroids(sample, n_clusters, seed), None
    )
    for _ in range(max_passes - 1):
        next_model, n_reassigned = _run_kmeans_iteration(
            vectors, model.means, model.anchors
        )
        log.info(
            "%d of %d vectors are nearer to another cell",
            n_reassigned,
            model.sizes.sum(),
        )
        if n_reassigned <= tolerance * model.sizes.sum():
            break
        model = next_model
    else:
        log.warning("The cells have not settled after %d passes", max_passes)
    return model


def assign_clusters(
    index: DataFrame, model: ClusterModel, keep_vectors: bool = False
) -> DataFrame:
    """Return rows with a valid vector, adding the cluster ID (``cell``) and the ``distance`` to the cluster mean."""
    centroids_bc = index.sparkSession.sparkContext.broadcast(
        (model.anchors, model.means)
    )
    columns_to_drop = [] if keep_vectors else ["embedding"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, means = centroids_bc.value
        for block, matrix, norms in iter_vector_blocks(batches, centroids.shape[1]):
            unit_vectors = matrix / norms[:, None]
            labels = _find_nearest_centroids(unit_vectors, centroids)
            assigned = block.append_column(
                "cell", pa.array(labels, pa.int32())
            ).drop_columns(columns_to_drop)
            yield assigned.append_column(
                "distance", pa.array(row_norms(unit_vectors - means[labels]))
            )

    return index.mapInArrow(
        assign, extend_schema(index.drop(*columns_to_drop), "cell int, distance double")
    )


def find_nearest_clusters(
    df: DataFrame, cluster_means: DataFrame, n: int, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return rows with a valid vector, adding a ``cell`` array of the ``n`` most similar clusters, best first."""
    means_table = (
        cluster_means.select("cell", "mean")
        .orderBy("cell")
        .limit(MAX_CLUSTERS + 1)
        .toArrow()
    )
    if means_table.num_rows > MAX_CLUSTERS:
        raise ValueError(f"There are more than {MAX_CLUSTERS} cells")
    means = as_matrix(means_table["mean"], width)
    normalized_means = means / np.maximum(row_norms(means), TIE_TOLERANCE)[:, None]
    centroids_bc = df.sparkSession.sparkContext.broadcast(
        (means_table["cell"].to_numpy(), normalized_means)
    )

    def select_top_clusters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cluster_ids, unit_centroids = centroids_bc.value
        for block, matrix, _ in iter_vector_blocks(batches, width):
            ranked_indices = np.argsort(
                -(matrix @ unit_centroids.T), axis=1, kind="stable"
            )
            yield block.append_column(
                "cell", to_list_array(cluster_ids[ranked_indices[:, :n]])
            )

    return df.mapInArrow(select_top_clusters, extend_schema(df, "cell array<int>"))
