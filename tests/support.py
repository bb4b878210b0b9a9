"""Shared test helpers for locating test data, building small DataFrames and comparing results with DuckDB."""

from __future__ import annotations

import importlib
import inspect
import math
import os
import pkgutil
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import foliolake.queries
from foliolake.runtime import create_local_df
from foliolake.sources.inputs import INPUT_SCHEMAS, input_path

CORPUS_TABLES = ("documents", "benchmark")


def data_dir(scale_factor: str) -> str:
    """Return the input data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def iter_queries() -> (
    Iterator[tuple[Callable[[SparkSession, str], DataFrame], str | None]]
):
    """Yield each built-in query with its reference SQL (``None`` if it has none)."""
    for module_info in pkgutil.iter_modules(foliolake.queries.__path__):
        module = importlib.import_module(f"foliolake.queries.{module_info.name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == module.__name__ and not name.startswith("_"):
                yield query, getattr(module, f"{name.upper()}_SQL", None)


def read_input_rows(input_dir: str, table_name: str) -> list[dict[str, Any]]:
    """Read an input table into a list of dictionaries without using Spark."""
    return pq.read_table(input_path(input_dir, table_name)).to_pylist()


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with an input table's schema, filling missing columns with nulls."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table_name])
    return create_local_df(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def make_downloads_df(
    spark: SparkSession, *files: tuple[str, int, bytes | None]
) -> DataFrame:
    """Build a DataFrame of synthetic downloads from (document ID, fetch day in June 2026, content) tuples."""
    rows = [
        {
            "file_id": day,
            "doc_id": doc_id,
            "fetched_at": at(f"2026-06-{day:02d}"),
            "http_status": 200,
            "content": content,
        }
        for doc_id, day, content in files
    ]
    return make_input_df(spark, "report_files", rows)


def compute_term_counts(text: str) -> list[float]:
    """Compute hashed term counts word by word, as a reference for the stub embedder."""
    vector = [0.0] * 1024
    for word in re.findall("[A-Za-z0-9]+", text):
        vector[zlib.crc32(word.lower().encode()) % 1024] += 1
    return vector


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples, preserving row order."""
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in (*INPUT_SCHEMAS, *CORPUS_TABLES):
            path = input_path(input_dir, table_name)
            if os.path.exists(path):
                connection.read_parquet(
                    f"{path}/*.parquet" if os.path.isdir(path) else path
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def _same(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return left == right or (
            len(left) == len(right) and all(map(_same, left, right))
        )
    return left == right


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two results are equal as multisets, within floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _same(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    actual = df.toArrow()
    expected = run_sql(input_dir, sql)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert_same_rows(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


def assert_is_percentile(
    estimate: float, values: list[float], quantile: float, error: float
) -> None:
    """Assert that ``estimate`` is in ``values`` and its relative rank is within ``error`` of ``quantile``."""
    assert estimate in values
    assert sum(value <= estimate for value in values) >= (quantile - error) * len(
        values
    )
    assert sum(value < estimate for value in values) <= (quantile + error) * len(values)
