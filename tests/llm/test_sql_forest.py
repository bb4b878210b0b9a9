from __future__ import annotations

import pickle
import random

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit

from foliolake.llm.sql_forest import SqlForest
from foliolake.runtime import create_local_df
from tests.support import collect_tuples


def make_noisy_examples(spark, n_rows):
    rng = random.Random(n_rows)
    points = [
        [rng.random(), rng.uniform(-1e-9, 1e-9), float(rng.randint(0, 3))]
        for _ in range(n_rows)
    ]
    rows = [
        (point, (point[0] + rng.gauss(0, 0.2) > point[2] / 3) != (point[1] > 0))
        for point in points
    ]
    return create_local_df(spark, rows, "point array<double>, positive boolean")


def test_probabilities_match_spark_ml_model(spark):
    examples_df = make_noisy_examples(spark, 600)
    train_df = examples_df.select(
        array_to_vector("point").alias("features"),
        col("positive").cast("double").alias("label"),
    )
    model = RandomForestClassifier(numTrees=9, maxDepth=7, seed=3).fit(train_df)
    forest = pickle.loads(pickle.dumps(SqlForest.of(spark, model)))
    predictions = collect_tuples(
        make_noisy_examples(spark, 80).select(
            "point", forest.probability(col("point")).alias("score")
        )
    )
    assert len({score for _, score in predictions}) > 40
    for point, score in predictions:
        assert score == pytest.approx(
            model.predictProbability(Vectors.dense(point))[1], abs=1e-12
        )


@pytest.mark.parametrize("positive", [False, True])
def test_single_training_example_produces_constant_prediction(spark, positive):
    train_df = make_noisy_examples(spark, 1).withColumn("positive", lit(positive))
    score = SqlForest.fit(train_df, "point", "positive", trees=12, depth=3).probability(
        col("point")
    )
    assert set(
        collect_tuples(make_noisy_examples(spark, 5).select(score.alias("score")))
    ) == {(float(positive),)}
