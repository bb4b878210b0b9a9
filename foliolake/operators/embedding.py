"""Generate, validate, parse and normalize embedding vectors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    lit,
    pmod,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from foliolake.functions.vectors import (
    EMBEDDING_WIDTH,
    is_finite,
    parse_number_list,
    vector_state,
)
from foliolake.models.signatures import Embedder, describe_failure
from foliolake.operators.matrices import BLOCK_ROWS
from foliolake.runtime import extend_schema, repartition_if_small

# Added to the L2 norm to avoid division by zero, so a zero vector stays zero.
NORM_EPSILON = 1e-9
HEALTH_SALT_BUCKETS = 4096


def _embed_batch(
    embedder: Embedder, texts: Sequence[str | None]
) -> list[tuple[np.ndarray | None, str | None]]:
    """Embed a batch and return a ``(vector, error)`` pair for each text.

    A failed batch is split recursively to isolate the failing texts. A connection error is not caused by
    the input, so it fails the whole batch without splitting.
    """
    try:
        if None in texts:
            raise ValueError("there is no text to embed")
        vectors = np.asarray(embedder(texts), np.float32)
        if vectors.ndim != 2 or len(vectors) != len(texts):
            raise ValueError(
                f"the model returned shape {vectors.shape} for {len(texts)} texts"
            )
        return [(vector, None) for vector in vectors]
    except Exception as error:
        if len(texts) == 1 or isinstance(error, ConnectionError):
            return [(None, describe_failure(error))] * len(texts)
    midpoint = len(texts) // 2
    return _embed_batch(embedder, texts[:midpoint]) + _embed_batch(
        embedder, texts[midpoint:]
    )


def embed_text(
    df: DataFrame, embedder: Embedder, column: str = "text", batch_size: int = 128
) -> DataFrame:
    """Embed ``column`` into ``embedding``. Failed rows get a null embedding and an ``error`` message.

    Every action on the result calls the model again, so materialize it before reuse.
    """
    df = df.drop("embedding", "error")

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                sub_batch = batch.slice(start, batch_size)
                vectors, errors = zip(
                    *_embed_batch(embedder, sub_batch[column].to_pylist()), strict=True
                )
                embedded = sub_batch.append_column(
                    "embedding", pa.array(vectors, pa.list_(pa.float32()))
                )
                yield embedded.append_column("error", pa.array(errors, pa.string()))

    return repartition_if_small(df).mapInArrow(
        embed_partition, extend_schema(df, "embedding array<float>, error string")
    )


def preview_embedding_dims(index: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` chunks of an index by id, with their embedding dimensions."""
    return (
        index.select("chunk_id", array_size("embedding").alias("dims"), "text")
        .orderBy("chunk_id")
        .limit(n)
    )


def summarize_embedding_health(
    index: DataFrame, expected_dim: int = EMBEDDING_WIDTH, n_examples: int = 3
) -> DataFrame:
    """Count chunks by vector ``state`` and dimension, with the lowest chunk ids as examples.

    Nearly all rows share one state, so they are counted and ranked per salt bucket first to avoid skew.
    """
    salted_window = Window.partitionBy("state", "dims", "salt")
    candidates = (
        index.select(
            "chunk_id",
            vector_state(col("embedding"), expected_dim).alias("state"),
            array_size("embedding").alias("dims"),
            pmod(xxhash64("chunk_id"), lit(HEALTH_SALT_BUCKETS)).alias("salt"),
        )
        .withColumns(
            {
                "place": row_number().over(salted_window.orderBy("chunk_id")),
                "n": count("*").over(salted_window),
            }
        )
        .filter(col("place") <= max(n_examples, 1))
    )
    return candidates.groupBy("state", "dims").agg(
        F.sum(when(col("place") == 1, col("n"))).alias("n_chunks"),
        F.slice(sort_array(collect_list("chunk_id")), 1, n_examples).alias("examples"),
    )


def parse_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Convert an array or string column to ``array<float>``. Incomplete or non-finite vectors become null."""
    is_string = dict(df.dtypes)[column] == "string"
    vector = col(column)
    parsed = df.withColumn(
        column,
        parse_number_list(vector) if is_string else vector.try_cast("array<float>"),
    )
    return parsed.withColumn(column, when(is_finite(vector), vector))


def l2_normalize(
    df: DataFrame, column: str = "embedding", eps: float = NORM_EPSILON
) -> DataFrame:
    """Replace ``column`` with its L2 ``norm`` and with ``unit``, the vector divided by ``norm + eps``.

    Vectors may have any dimension. Both outputs are null for a null or non-finite vector.
    """

    def normalize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                sub_batch = batch.slice(start, BLOCK_ROWS)
                dims = pc.list_value_length(sub_batch[column]).fill_null(0).to_numpy()
                values = (
                    sub_batch[column]
                    .flatten()
                    .to_numpy(zero_copy_only=False)
                    .astype(np.float64)
                )
                row_indices = np.repeat(np.arange(sub_batch.num_rows), dims)
                norms = np.sqrt(
                    np.bincount(row_indices, np.square(values), sub_batch.num_rows)
                )
                is_invalid = ~np.isfinite(norms) | sub_batch[column].is_null().to_numpy(
                    zero_copy_only=False
                )
                divisors = np.where(is_invalid | (norms == 0), 1.0, norms + eps)
                scaled = (values / divisors[row_indices]).astype(np.float32)
                offsets = np.cumsum([0, *dims], dtype=np.int32)
                with_norm = sub_batch.append_column(
                    "norm", pa.array(norms, pa.float64(), mask=is_invalid)
                ).drop_columns(column)
                yield with_norm.append_column(
                    "unit",
                    pa.ListArray.from_arrays(
                        offsets, scaled, mask=pa.array(is_invalid)
                    ),
                )

    return df.mapInArrow(
        normalize_partition,
        extend_schema(df.drop(column), "norm double, unit array<float>"),
    )
