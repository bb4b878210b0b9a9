"""Corpus table reader and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliolake.operators.joins import lookup_join
from foliolake.operators.ranking import deduplicate
from foliolake.runtime import repartition_if_small, materialize_with_metrics
from foliolake.sources.inputs import input_path

# Bytes of text that a task converts to NumPy arrays at a time. The arrays use tens of bytes per character.
CHUNK_BYTES = 2**20
# Lower than Spark's 64 MB default because several copies of each Arrow batch are held off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 16 * 2**20
# Row limit for broadcasting a narrow table (a few numeric columns) to avoid shuffling document text.
BROADCAST_ROWS = 1_000_000

Columns = dict[str, np.ndarray | pa.Array | list]


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus table with all the columns in its Parquet files."""
    return spark.read.parquet(input_path(folder, name))


def sanitize_text(column: str = "text") -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last. Rows with a null id are dropped.

    Only the ids are shuffled unless duplicates exist.
    """
    valid_df = docs.filter(col("doc_id").isNotNull())
    max_count = (
        valid_df.groupBy("doc_id")
        .agg(F.count("*").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    return (
        deduplicate(valid_df, ["doc_id"], [desc("text")])
        if max_count and max_count > 1
        else valid_df
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def stash_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` to shared storage and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, {"rows": F.count("*")})
    return materialized_df, metrics["rows"]


def join_by_id(
    wide_df: DataFrame, narrow_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``doc_id``. Count ``narrow_df`` and broadcast it up to ``BROADCAST_ROWS`` rows; otherwise shuffle."""
    narrow_df, count = stash_and_count(narrow_df)
    return wide_df.join(
        broadcast(narrow_df) if count <= BROADCAST_ROWS else narrow_df, "doc_id", how
    )


def fetch_by_id(
    wide_df: DataFrame, requests_df: DataFrame, spread_by: str
) -> DataFrame:
    """Join like ``join_by_id``, but handle skewed ids by salting on ``spread_by`` when too large to broadcast."""
    requests_df, count = stash_and_count(requests_df)
    if count <= BROADCAST_ROWS:
        return broadcast(requests_df).join(wide_df, "doc_id")
    return lookup_join(requests_df, wide_df, ["doc_id"], spread_by, "inner")


def bounded_sample(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample the ``limit`` rows with the lowest hash of ``keys``, so the result is independent of partitioning."""
    key_hash = xxhash64(*keys)
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    # Pre-filter so that each partition doesn't send ``limit`` rows to the final sort.
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(limit)
    )


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from named columns, ordered and cast to match ``schema``."""
    arrays = [
        (
            value.cast(field.type)
            if isinstance(value := columns[field.name], pa.Array)
            else pa.array(value, field.type)
        )
        for field in schema
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def with_bounded_batches(rows: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores, and set the session's Arrow batch limit to ``BATCH_BYTES`` if unset."""
    if rows.sparkSession.conf.get(BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return repartition_if_small(rows)


def _split_into_chunks(texts: pa.Array, chunk_bytes: int) -> list[np.ndarray]:
    """Group row indices into chunks of about ``chunk_bytes``. Texts are grouped by similar length and never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    order = np.argsort(sizes, kind="stable")
    return np.split(
        order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // chunk_bytes)) + 1
    )


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
    payload: str = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk of ``rows``. Chunks are sized by the ``payload`` column, which must be non-null."""
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_into_chunks(batch[payload], chunk_bytes):
                yield record_batch(func(batch.take(chunk)), schema)

    return with_bounded_batches(rows).mapInArrow(process_batches, schema_ddl)


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    schema = arrow_schema(schema_ddl)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches([record_batch(func(group), schema)]),
        schema_ddl,
    )


def annotate(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` by applying ``func`` to chunks of texts, one result per text.

    Only the text column is sent to Python. All rows are kept, regardless of their other columns.
    """
    schema = arrow_schema(schema_ddl)

    def annotate_texts(texts: pa.Array) -> pa.Array:
        chunks = _split_into_chunks(texts, chunk_bytes)
        chunk_results = [
            record_batch(func(texts.take(chunk)), schema).to_struct_array()
            for chunk in chunks
        ]
        return pa.concat_arrays(chunk_results).take(np.argsort(np.concatenate(chunks)))

    result = arrow_udf(annotate_texts, StructType.fromDDL(schema_ddl))(sanitize_text())
    return with_bounded_batches(docs).withColumns(
        {name: result[name] for name in schema.names}
    )
