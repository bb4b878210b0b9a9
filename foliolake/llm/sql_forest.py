"""A random forest trained with Spark ML and evaluated with built-in SQL functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    lit,
    transform,
    when,
)

from foliolake.runtime import new_scratch_path

# Tells the estimator that there are two classes even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Node(NamedTuple):
    """A tree node. Rows go ``left`` if their ``feature`` is at most ``threshold``. Leaves point to themselves."""

    feature: int
    threshold: float
    left: int
    right: int
    positive_share: float


def _constant_array(values: Sequence[float], data_type: str) -> Column:
    """Build a constant array that stays a single plan node regardless of length. The optimizer parses it once."""
    return F.split(lit(",".join(map(repr, values))), ",").cast(f"array<{data_type}>")


@dataclass(frozen=True)
class SqlForest:
    """A flattened forest: the ``nodes`` of all trees, the indices of their ``roots``, and the maximum ``depth``.

    Instances are picklable and do not depend on a SparkSession.
    """

    nodes: tuple[Node, ...]
    roots: tuple[int, ...]
    depth: int

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> SqlForest:
        """Convert a binary classifier with numeric features. Each tree has fewer than ``2 ** (depth + 1)`` nodes."""
        model.save(path := new_scratch_path(spark))
        nodes_df = spark.read.parquet(f"{path}/data").select(
            col("treeID").alias("tree"), "nodeData.*"
        )
        rows = sorted(nodes_df.collect(), key=lambda row: (row["tree"], row["id"]))
        node_indices = {
            (row["tree"], row["id"]): index for index, row in enumerate(rows)
        }
        nodes = []
        for index, row in enumerate(rows):
            positive_share = row["impurityStats"][1] / (sum(row["impurityStats"]) or 1)
            split = row["split"]
            if row["leftChild"] < 0:
                nodes.append(Node(0, 0.0, index, index, positive_share))
            else:
                left, right = (
                    node_indices[row["tree"], row[child]]
                    for child in ("leftChild", "rightChild")
                )
                nodes.append(
                    Node(
                        split["featureIndex"],
                        split["leftCategoriesOrThreshold"][0],
                        left,
                        right,
                        positive_share,
                    )
                )
        # Exclude trees whose bootstrap sample was empty.
        roots = [
            index
            for index, row in enumerate(rows)
            if row["id"] == 0 and any(row["impurityStats"])
        ]
        return cls(tuple(nodes), tuple(roots or [0]), model.getMaxDepth())

    @classmethod
    def fit(
        cls, df: DataFrame, features_col: str, label_col: str, trees: int, depth: int
    ) -> SqlForest:
        """Fit a forest on a numeric array column and a boolean label. The input must be non-empty with no nulls."""
        train_df = df.select(
            array_to_vector(col(features_col)).alias("features"),
            col(label_col)
            .cast("double")
            .alias("label", metadata=BINARY_LABEL_METADATA),
        )
        estimator = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1
        )
        return cls.of(df.sparkSession, estimator.fit(train_df))

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for ``features``, averaged over all trees.

        Trees are traversed with array lookups, as nested CASE expressions would exceed the codegen method size limit.
        """
        field_types = ("int", "double", "int", "int", "double")
        feature, threshold, left, right, positive_share = map(
            _constant_array, zip(*self.nodes, strict=True), field_types
        )

        def sum_tree_scores(values: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return when(
                    values[feature[node]] <= threshold[node], left[node]
                ).otherwise(right[node])

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + positive_share[
                        aggregate(array_repeat(lit(0), self.depth), root, select_child)
                    ]
                )

            return aggregate(
                _constant_array(self.roots, "int"), lit(0.0), add_tree_score
            )

        # Bind the features to a lambda argument so they are evaluated once rather than at every node.
        return transform(array(features), sum_tree_scores)[0] / len(self.roots)
