from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from foliolake.operators.joins import lookup_join
from foliolake.operators.ranking import (
    deduplicate,
    add_running_totals,
    sort_globally,
    top_n_per_group,
    top_n_rows,
)
from foliolake.runtime import create_local_df
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of the rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 997 END AS key"
    return spark.range(0, 20_000, numPartitions=5).selectExpr(
        "id", key_expr, "id % 7 AS amount"
    )


def get_max_partition_size(df):
    return max(
        count for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
    )


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_totals_match_window_functions(skewed, set_option, group_by):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    window = Window.partitionBy(*group_by).orderBy(desc("id"))
    expected_df = skewed.withColumns(
        {"place": F.row_number().over(window), "total": F.sum("amount").over(window)}
    )
    actual_df = add_running_totals(
        skewed, [desc("id")], {"place": lit(1), "total": col("amount")}, group_by
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_running_totals_number_duplicate_rows_without_gaps(spark, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "id DIV 3000 AS value"
    )
    numbered_df = add_running_totals(duplicates_df, ["value"], {"place": lit(1)})
    assert sorted(collect_tuples(numbered_df, "place")) == [
        (row_number,) for row_number in range(1, 3001)
    ]


def test_global_sort_spreads_duplicate_keys_across_partitions(skewed, set_option):
    set_option("spark.sql.adaptive.enabled", False)
    keys_df = skewed.select("key")
    assert collect_tuples(sort_globally(keys_df, ["key"])) == collect_tuples(
        keys_df.orderBy("key")
    )
    assert get_max_partition_size(keys_df.orderBy("key")) >= 10_000
    assert get_max_partition_size(sort_globally(keys_df, ["key"])) < 5000


def test_ties_do_not_produce_extra_rows(spark):
    rows = [("a", 5, "z"), ("a", 5, "y"), ("a", 5, "x"), (None, None, "w")]
    df = create_local_df(spark, rows, "k string, v int, t string")
    order_by = [desc("v"), "t"]
    top_two_df = top_n_per_group(df.repartition(3), ["k"], order_by, 2)
    assert_same_rows(
        collect_tuples(top_two_df, "t", "rank"), [("x", 1), ("y", 2), ("w", 1)]
    )
    assert_same_rows(
        collect_tuples(deduplicate(df, ["k"], order_by), "t"), [("x",), ("w",)]
    )
    assert collect_tuples(top_n_rows(df, order_by, 2), "t", "rank") == [
        ("x", 1),
        ("y", 2),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, set_option, how):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(600).selectExpr(
        "int(id % 500) AS key", "string(id) AS name"
    )
    assert_same_rows(
        collect_tuples(lookup_join(skewed, lookup_df, ["key"], "id", how)),
        collect_tuples(skewed.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    assert get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= 10_000
    assert get_max_partition_size(lookup_join(skewed, lookup_df, ["key"], "id")) < 5000


def test_rejects_join_type_that_would_duplicate_lookup_rows(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, ["key"], "id", "full")
