from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pytest

from foliolake.llm import queries
from foliolake.llm.corpus import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    bounded_sample,
    with_bounded_batches,
)
from foliolake.sources.inputs import input_path
from tests.support import data_dir, collect_tuples
from tests.test_lost_executors import losses

__all__ = ["losses"]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicate_components,
            queries.NEAR_DUPLICATE_COMPONENTS_SQL,
            id="near duplicates",
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries.BENCHMARK_CONTAMINATION_SQL,
            id="contamination",
        ),
    ],
)
def test_query_matches_reference_sql_despite_lost_shuffle_outputs(
    spark, losses, query, sql
):
    corpus_dir = data_dir("sf0.01")
    actual = sorted(collect_tuples(query(spark, corpus_dir)))
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(input_path(corpus_dir, table_name)).create_view(
                table_name
            )
        assert actual == sorted(connection.sql(sql).fetchall())


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    first, second = (
        collect_tuples(bounded_sample(spark.range(0, 9000, 1, n_partitions), 50, "id"))
        for n_partitions in (1, 7)
    )
    assert first == second and len(first) == 50


def test_respects_session_batch_size_limit(spark, set_option):
    set_option(BATCH_BYTES_SETTING, 12345)
    with_bounded_batches(spark.range(1))
    assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
    spark.conf.unset(BATCH_BYTES_SETTING)
    with_bounded_batches(spark.range(1))
    assert spark.conf.get(BATCH_BYTES_SETTING) == str(BATCH_BYTES)


def test_readme_example_runs(spark, capsys):
    readme = Path(queries.__file__).with_name("README.md").read_text()
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    exec(example.replace("/data/corpus", data_dir("sf0.001")), {"spark": spark})
    stdout = capsys.readouterr().out
    assert all(column in stdout for column in ("failed_rules", "lang_spans", "n_union"))
