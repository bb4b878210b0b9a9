"""Tests for skewed joins above the broadcast threshold, where one document ID is a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from foliolake.llm import corpus
from foliolake.llm.components import connected_components
from tests.llm.support import documents
from tests.support import collect_tuples


@pytest.fixture(autouse=True)
def without_broadcasts(set_option, monkeypatch):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)


def test_fetch_by_id_spreads_hot_key_across_partitions(spark):
    requests = spark.range(4000).select(
        when(col("id") < 10, 1).otherwise(0).cast("long").alias("doc_id"), "id"
    )
    result_df = corpus.fetch_by_id(documents(spark, ["pivot", "other"]), requests, "id")
    rows = sorted(
        collect_tuples(
            result_df.select("id", "text", spark_partition_id().alias("task"))
        )
    )
    assert [text for _, text, _ in rows] == ["other"] * 10 + ["pivot"] * 3990
    partition_ids = [partition_id for _, _, partition_id in rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 3


def test_connected_components_of_star_graph_with_max_id_hub(spark):
    edges = spark.range(2000).select(
        col("id").alias("a"), lit(2000).cast("long").alias("b")
    )
    assert sorted(collect_tuples(connected_components(edges))) == [
        (doc_id, 0) for doc_id in range(1, 2001)
    ]
