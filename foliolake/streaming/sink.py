"""Exactly-once streaming sink for lakehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from foliolake.sources.lakehouse import Lakehouse, Progress


def is_batch_committed(lake: Lakehouse, table: str, progress: Progress) -> bool:
    """Return whether the latest commit to ``table`` has this batch's progress marker."""
    return lake.progress(table).get("batch") == progress["batch"]


def get_stream_state_path(lake: Lakehouse, table: str) -> str:
    """Return the checkpoint and state directory of the stream that writes to ``table``."""
    return f"{lake.root}/streams/{table}"


def add_streaming_column(
    lake: Lakehouse, table: str, column: str, data_type: str
) -> None:
    """Add a column required by the stream, filled with nulls, to a batch-built table that lacks it."""
    if lake.exists(table) and column not in (existing_df := lake.read(table)).columns:
        lake.write(table, existing_df.withColumn(column, lit(None).cast(data_type)))


def start_stream(
    lake: Lakehouse,
    table: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Progress], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``write_batch`` on ``stream_df`` every ``interval`` or, if unset, until all available files are processed.

    ``write_batch`` must commit to ``table`` as its last step, passing the progress marker it receives. After a
    crash, Spark replays the last batch, and the marker shows whether that batch was already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = lake.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        progress = {"batch": f"{query_id}/{batch_id}"}
        if not is_batch_committed(lake, table, progress):
            write_batch(batch_df, progress)

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=f"{get_stream_state_path(lake, table)}/checkpoint"
    )
