from __future__ import annotations

import os
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from foliolake.operators.audit import layer_history, table_history
from foliolake.plans.catalog import build_if_empty, describe_lakehouse, set_up_lakehouse
from foliolake.plans.merging import merge_into
from foliolake.runtime import (
    in_parallel,
    create_local_df,
    new_scratch_path,
    get_checkpoint_dir,
)
from foliolake.sources.files import read_files, read_jsonl, write_jsonl
from foliolake.sources.journal import CommitLog
from foliolake.sources.lakehouse import (
    FILE_AREA_LAYERS,
    LAYERS,
    Lakehouse,
    MissingTableError,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)

TABLE = "silver.projects"


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, value bigint")


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('disk full'), id) AS value"
    )


def test_write_overwrites_rows_and_schema_without_affecting_existing_readers(
    spark, lake
):
    snapshot_df = lake.write(TABLE, make_key_value_df(spark, ("a", 1)))
    lake.write(TABLE, spark.range(2))
    reopened_lake = Lakehouse(spark, lake.root)
    assert sorted(collect_tuples(reopened_lake.read(TABLE))) == [(0,), (1,)]
    assert collect_tuples(snapshot_df) == [("a", 1)]


def test_relative_root_resolves_to_absolute_uri(spark):
    root = Lakehouse(spark, "lakes/mine").root
    assert root.startswith("file:/") and root.endswith("/lakes/mine")


def test_table_can_be_overwritten_from_itself(spark, lake):
    stored_df = lake.write(TABLE, make_key_value_df(spark, ("a", 1)))
    assert collect_tuples(
        lake.write(TABLE, stored_df.withColumn("value", col("value") + 1))
    ) == [("a", 2)]


@pytest.mark.parametrize(
    "operation", [Lakehouse.write, Lakehouse.append, partial(merge_into, keys=["key"])]
)
def test_failed_write_leaves_table_unchanged(spark, lake, operation):
    lake.write(TABLE, make_key_value_df(spark, ("1", 10)))
    with pytest.raises(Exception, match="disk full"):
        operation(lake, TABLE, make_failing_df(spark))
    assert (lake.version(TABLE), collect_tuples(lake.read(TABLE))) == (1, [("1", 10)])


def test_uncommitted_append_is_not_visible(spark, lake, monkeypatch):
    lake = replace(lake, namespace="append_test")
    lake.create_layers()
    lake.append(TABLE, make_key_value_df(spark, ("a", 1)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitLog, "add", lambda self, entry: 1 / 0)
        lake.append(TABLE, make_key_value_df(spark, ("lost", 2)))
    assert collect_tuples(lake.read(TABLE)) == [("a", 1)]
    assert_same_rows(
        collect_tuples(lake.append(TABLE, make_key_value_df(spark, ("b", 3)))),
        [("a", 1), ("b", 3)],
    )
    assert_same_rows(
        collect_tuples(spark.table("append_test_silver.projects")), [("a", 1), ("b", 3)]
    )
    assert collect_tuples(lake.last_written(TABLE)) == [("b", 3)]


def test_merge_updates_inserts_and_deletes(spark, lake):
    lake.write(
        TABLE,
        make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4), ("gone", 5)),
    )
    changes_df = make_key_value_df(
        spark, ("a", 10), (None, 40), ("new", 6), ("gone", None)
    )
    upserts_df = changes_df.filter("value IS NOT NULL")
    merged_df = merge_into(
        lake,
        TABLE,
        upserts_df,
        ["key"],
        keys_from=changes_df,
        metrics={"total": F.sum("value")},
    )
    assert_same_rows(
        collect_tuples(merged_df), [("a", 10), ("b", 3), (None, 40), ("new", 6)]
    )
    assert lake.metrics(TABLE) == {"rows": 4, "total": 59}


def test_merge_combines_only_matched_keys(spark, lake):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    lake.write(
        TABLE,
        make_key_value_df(spark, ("a", 1), ("a", 100), ("b", 2), ("b", 3)).coalesce(1),
    )
    merged_df = merge_into(
        lake, TABLE, make_key_value_df(spark, ("a", 5)), ["key"], sum_by_key
    )
    assert_same_rows(collect_tuples(merged_df), [("a", 106), ("b", 2), ("b", 3)])


def test_catalog_view_of_merged_table_reads_many_files_in_one_scan(
    spark, lake, set_option
):
    lake = replace(lake, namespace="merge_test")
    lake.create_layers()
    set_option("spark.sql.files.maxRecordsPerFile", 1)
    lake.write(TABLE, spark.range(600))
    assert (
        len(merge_into(lake, TABLE, spark.range(599, 601), ["id"]).inputFiles()) >= 600
    )
    view_df = spark.table("merge_test_silver.projects")
    assert (get_physical_plan(view_df).count("FileScan"), view_df.count()) == (1, 601)


def test_registered_source_files_are_not_modified(spark, lake, tmp_path):
    source_path = str(tmp_path / "source")
    make_key_value_df(spark, ("a", 1), ("b", 2)).write.parquet(source_path)
    lake.register(TABLE, source_path)
    assert_same_rows(
        collect_tuples(
            merge_into(lake, TABLE, make_key_value_df(spark, ("a", 9)), ["key"])
        ),
        [("a", 9), ("b", 2)],
    )
    lake.write(TABLE, make_key_value_df(spark))
    assert_same_rows(
        collect_tuples(spark.read.parquet(source_path)), [("a", 1), ("b", 2)]
    )


def test_append_rejects_schema_mismatch(spark, lake):
    lake.write(TABLE, make_key_value_df(spark, ("a", 1)))
    with pytest.raises(ValueError, match="other columns"):
        lake.append(TABLE, spark.range(1))


def test_read_raises_on_missing_table_or_invalid_name(lake):
    with pytest.raises(MissingTableError):
        lake.read(TABLE)
    with pytest.raises(ValueError, match="layer.table"):
        lake.read("silver.../outside")


def test_audit_reports_reflect_commit_history(spark, lake):
    assert lake.history().isEmpty()
    lake.write(
        "bronze.projects_raw",
        make_key_value_df(spark, ("a", 1), ("b", None)),
        {"filled": count("value")},
        {"mark": 1},
    )
    lake.write(TABLE, make_key_value_df(spark))
    lake.append("bronze.projects_raw", make_key_value_df(spark, ("c", 3)), {"known": 7})
    assert collect_tuples(layer_history(lake.history()), "layer", "operation") == [
        ("bronze", "APPEND"),
        ("silver", "REPLACE"),
        ("bronze", "REPLACE"),
    ]
    ranked_commits = collect_tuples(
        table_history(lake.history(), "bronze.projects_raw"),
        "rank",
        "operation_metrics",
    )
    assert {rank: dict(metrics) for rank, metrics in ranked_commits} == {
        1: {"rows": "1", "known": "7"},
        2: {"rows": "2", "filled": "1"},
    }
    assert lake.progress("bronze.projects_raw") == {"mark": 1}


def test_commit_log_increments_version_per_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "notes"))
    assert commit_log.read() is None
    for version in range(1, 19):
        commit_log.add({"n": version})
        assert commit_log.read() == {"n": version, "version": version}


def test_setup_is_idempotent_and_registers_tables_in_catalog(spark, lake, tmp_path):
    lake, source_path = replace(lake, namespace="setup_test"), str(tmp_path / "source")
    make_key_value_df(spark, ("a", 1)).write.parquet(source_path)
    set_up_lakehouse(lake, {TABLE: source_path})
    lake.append(TABLE, make_key_value_df(spark, ("b", 2)))
    spark.range(1).createOrReplaceTempView("of_another_job")
    set_up_lakehouse(lake, {TABLE: source_path})
    assert spark.table("setup_test_silver.projects").count() == 2
    spark.sql("DROP VIEW setup_test_silver.projects")
    set_up_lakehouse(lake, {TABLE: source_path})

    assert_same_rows(
        collect_tuples(spark.table("setup_test_silver.projects")), [("a", 1), ("b", 2)]
    )
    assert all(
        spark.catalog.getDatabase(lake.database(layer)).description == LAYERS[layer]
        for layer in LAYERS
    )
    assert all(os.path.isdir(lake.area(name)) for name in FILE_AREA_LAYERS)
    empty_layer_rows = [
        (layer, None, None, None, None, None)
        for layer in ("bronze", "gold", "docs", "ml")
    ]
    column_rows = [
        ("silver", "projects", "key", 1, "string", 2),
        ("silver", "projects", "value", 2, "bigint", 2),
    ]
    assert_same_rows(
        collect_tuples(describe_lakehouse(lake)), empty_layer_rows + column_rows
    )


def test_build_if_empty_skips_populated_table_unless_forced(spark, lake):
    def build():
        return make_key_value_df(spark, ("a", 1))

    assert build_if_empty(lake, TABLE, build)
    assert not build_if_empty(lake, TABLE, lambda: pytest.fail("the input was read"))
    assert build_if_empty(lake, TABLE, build, force=True)
    lake.write(TABLE, make_key_value_df(spark))
    assert build_if_empty(lake, TABLE, build)
    assert collect_tuples(lake.read(TABLE)) == [("a", 1)]


def test_build_if_empty_raises_on_corrupt_table(spark, lake):
    lake.write(TABLE, make_key_value_df(spark, ("a", 1)))
    for data_file in Path(lake.root).rglob("*.parquet"):
        data_file.write_bytes(b"corrupted on purpose for this test")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        build_if_empty(lake, TABLE, lambda: make_key_value_df(spark))


def test_jsonl_round_trip(spark, tmp_path):
    df = make_key_value_df(spark, ('line\nbreak "quoted"', 1), (None, 2))
    write_jsonl(df, str(tmp_path / "rows"))
    assert_same_rows(
        collect_tuples(read_jsonl(spark, str(tmp_path / "rows"))), collect_tuples(df)
    )
    assert read_jsonl(spark, str(tmp_path / "rows"), "value string").dtypes == [
        ("value", "string")
    ]


def test_read_jsonl_preserves_fields_that_differ_only_in_case(spark, tmp_path):
    path = tmp_path / "records.jsonl"
    path.write_text(
        '{"status": "a", "Status": "b", "status_2": "c", "tags": [{"n": 1, "N": 2}]}\n'
    )
    expected = {
        "status": "a",
        "Status_3": "b",
        "status_2": "c",
        "tags": [{"n": 1, "N_2": 2}],
    }
    assert collect_dicts(read_jsonl(spark, str(path))) == [expected]


def test_only_matching_files_are_read(spark, tmp_path):
    files = [("a.pdf", b"\x00\xff"), ("b.pdf", b"two"), ("notes.txt", b"three")]
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    assert_same_rows(collect_tuples(read_files(spark, str(tmp_path))), files[:2])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_parallel_actions_preserve_result_order_and_propagate_errors(spark):
    assert in_parallel(spark, [spark.range(3).count, spark.range(1).count]) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        in_parallel(spark, [spark.range(3).count, lambda: 1 / 0])
