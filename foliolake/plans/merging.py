"""Table upserts, implemented as a join followed by an overwrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from foliolake.runtime import materialize_unless_small
from foliolake.sources.lakehouse import Lakehouse, Metrics, Progress


def merge_into(
    lake: Lakehouse,
    table: str,
    changes: DataFrame,
    keys: Sequence[str | Column],
    combine: Callable[[DataFrame], DataFrame] | None = None,
    keys_from: DataFrame | None = None,
    metrics: Metrics | None = None,
    progress: Progress | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``table``, replacing all rows with matching keys, and return the updated table.

    Key matching is null-safe. If given, ``combine`` is applied to the union of the matched rows and the changes, and
    its result replaces them. ``keys_from`` can supply the keys to replace; a key that appears only there is deleted.
    As long as the changed keys are small enough to broadcast, unmatched rows are copied without a shuffle.
    """
    if not lake.exists(table):
        return lake.write(
            table,
            combine(changes) if combine else changes,
            metrics,
            progress,
            operation="MERGE",
        )
    target = lake.read(table)
    merge_key = struct(*keys)
    changed_keys = materialize_unless_small(
        (changes if keys_from is None else keys_from)
        .select(merge_key.alias("_key"))
        .distinct()
    )
    join_condition = merge_key == col("_key")
    if combine:
        changes = combine(
            target.join(changed_keys, join_condition, "semi").unionByName(changes)
        )
    merged = target.join(changed_keys, join_condition, "anti").unionByName(
        changes, allowMissingColumns=True
    )
    return lake.write(table, merged, metrics, progress, operation="MERGE")
