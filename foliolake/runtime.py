"""Helpers for multi-step jobs: checkpointing, materialization, caching and concurrent actions."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark's minimum split size for file scans.
MIN_SPLIT_BYTES = 4 * 2**20

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is shared by all executors and survives executor loss.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a
    temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and configured_dir.rpartition(":")[2].strip("/") not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            temp_dir = tempfile.mkdtemp(prefix="foliolake-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
            sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that executor loss cannot change its rows through recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def observe_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Return ``df`` with ``metrics`` observed, and a getter for their values that blocks until the first action ends.

    The action must run in the same session as ``df``; Spark does not report observations across sessions.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    return (
        df.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        lambda: observation.get,
    )


def materialize_with_metrics(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``df`` to a scratch path as Parquet, and return the reloaded DataFrame and the observed ``metrics``."""
    path = new_scratch_path(df.sparkSession)
    df, get_metrics = observe_metrics(df, metrics)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), get_metrics()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint``, this allows column pruning and accurate size statistics."""
    return materialize_with_metrics(df, {})[0]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from file sizes without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is already broadcastable, since its actual size may allow a broadcast join."""
    return df if can_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small batch input across all cores before expensive per-row work. Other inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= parallelism * MIN_SPLIT_BYTES:
        return df
    return df.repartition(parallelism)


def in_parallel(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order once all have finished."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def quoted(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats its dots, spaces and backticks literally."""
    return "`{}`".format(name.replace("`", "``"))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Fail fast if ``df`` is missing any of ``columns``. ``description`` identifies it in the error message."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in ``columns_ddl`` appended."""
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
