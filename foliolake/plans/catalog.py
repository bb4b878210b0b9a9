"""Lakehouse setup, catalog listings, and helpers to skip stages whose table is already populated."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from foliolake.runtime import in_parallel, create_local_df
from foliolake.sources.lakehouse import LAYERS, Lakehouse

log = logging.getLogger(__name__)

LISTING_SCHEMA = "layer string, table_name string, column_name string, ordinal int, data_type string, row_count bigint"


def set_up_lakehouse(lake: Lakehouse, table_paths: Mapping[str, str]) -> None:
    """Create missing layers and file areas, and register missing tables from the Parquet paths in ``table_paths``."""
    lake.create_layers()

    def ensure_registered(table: str, path: str) -> None:
        if lake.exists(table):
            lake.expose(table)
        else:
            lake.register(table, path)

    in_parallel(
        lake.spark,
        [
            partial(ensure_registered, table, path)
            for table, path in table_paths.items()
        ],
    )


def _describe_table(lake: Lakehouse, layer: str, table_name: str) -> DataFrame:
    df = lake.spark.table(f"{lake.database(layer)}.{table_name}")
    columns = [
        struct(
            lit(column).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(dtype).alias("data_type"),
        )
        for ordinal, (column, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(count("*").alias("row_count")).select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        inline(array(*columns)),
        "row_count",
    )


def describe_layer(lake: Lakehouse, layer: str) -> DataFrame:
    """Describe a layer's Spark catalog tables, one row per column. An empty layer yields one otherwise null row."""
    catalog_rows = lake.spark.sql(f"SHOW TABLES IN {lake.database(layer)}").collect()
    tables = [
        _describe_table(lake, layer, row["tableName"])
        for row in catalog_rows
        if not row["isTemporary"]
    ]
    return reduce(
        DataFrame.unionByName,
        tables or [create_local_df(lake.spark, [(layer, *[None] * 5)], LISTING_SCHEMA)],
    )


def describe_lakehouse(lake: Lakehouse) -> DataFrame:
    """Return the union of ``describe_layer`` for all layers."""
    layers = in_parallel(
        lake.spark, [partial(describe_layer, lake, layer) for layer in LAYERS]
    )
    return reduce(DataFrame.unionByName, layers)


def needs_build(lake: Lakehouse, table: str, force: bool = False) -> bool:
    """Return True if ``table`` is missing or empty, or if ``force`` is set."""
    if not force and lake.has_rows(table):
        log.info("%s has rows, so its build is skipped", table)
        return False
    return True


def build_if_empty(
    lake: Lakehouse, table: str, build: Callable[[], DataFrame], force: bool = False
) -> bool:
    """Overwrite ``table`` with ``build()`` if it has no rows or ``force`` is set. Return whether it was built."""
    if should_build := needs_build(lake, table, force):
        lake.write(table, build())
    return should_build
