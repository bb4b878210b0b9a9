"""Pack document pieces into training sequences to reduce padding."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from foliolake.llm.corpus import Columns, map_chunks
from foliolake.llm.cutting_stock import Pattern, plan_bins
from foliolake.llm.strings import lengths_to_bounds, get_byte_buffers, concat_ranges
from foliolake.operators.ranking import add_running_totals
from foliolake.runtime import create_local_df, materialize

SLOT_SCHEMA = "size bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint"
SEQUENCE_SCHEMA = """
    sequence_id bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>,
    input_ids array<int>"""


def _assign_slots(
    plan: Mapping[Pattern, int],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield ``SLOT_SCHEMA`` rows that map rank ranges within each size class to each pattern's sequences."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for size, per_sequence in Counter(pattern).items():
            yield size, next_rank[size], next_rank[
                size
            ] + n_sequences * per_sequence, per_sequence, first_sequence
            next_rank[size] += n_sequences * per_sequence
        first_sequence += n_sequences


def pack_pieces(
    pieces: DataFrame, max_length: int = 2048, size_classes: int = 512
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on the output of ``tokenize_and_split``.

    Lengths are rounded up into ``size_classes`` buckets, and only their histogram is collected to the driver. A
    cutting-stock plan determines which sizes share a sequence. Pieces are ranked within their size class using
    balanced ranges, then assigned to sequences by rank. Offsets use the actual lengths, so sequences have no gaps.

    Sequence ids are consecutive from 0. Ties are broken by ``doc_id`` and ``start``, so the result does not
    depend on partitioning. Empty input returns an empty result.
    """
    size_classes = min(size_classes, max_length)
    materialized = materialize(pieces.drop("sequence_id", "offset"))
    size = ceil(col("length") * size_classes / max_length).alias("size")
    piece_sizes = materialized.select("doc_id", "start", "length", size)

    demand = np.zeros(size_classes, np.int64)
    for size_class, count in (
        piece_sizes.groupBy(least("size", lit(size_classes + 1))).count().collect()
    ):
        if not 1 <= size_class <= size_classes:
            raise ValueError(f"Pieces must have 1 to {max_length} tokens")
        demand[size_class - 1] = count
    # Safe to broadcast: the plan has only a few patterns per size class, regardless of the number of pieces.
    slots = broadcast(
        create_local_df(
            pieces.sparkSession, _assign_slots(plan_bins(demand)), SLOT_SCHEMA
        )
    )

    ranked = add_running_totals(
        piece_sizes, ["doc_id", "start"], {"place": lit(1)}, group_by=["size"]
    )
    matched = ranked.join(slots, "size").filter(
        "place > first_rank AND place <= end_rank"
    )
    assigned = matched.withColumn(
        "sequence_id",
        expr("first_sequence + (place - first_rank - 1) div per_sequence"),
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "doc_id", "start"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    positions = assigned.select(
        "doc_id", "start", "sequence_id", offset.alias("offset")
    )
    return materialized.join(positions, ["doc_id", "start"])


def assemble_sequences(
    packed: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence from ``pack_pieces`` output, with its ``input_ids`` and the source of each piece.

    ``n_tokens`` excludes padding. Sequences are padded to ``max_length`` with ``pad_id`` unless their length is a
    power of two, in which case a trainer can batch them without padding.
    """

    def pad_sequences(batch: pa.RecordBatch) -> Columns:
        data, _ = get_byte_buffers(batch["ids"])
        n_tokens = batch["n_tokens"].to_numpy()
        bounds = lengths_to_bounds(
            np.where(n_tokens & (n_tokens - 1), max_length, n_tokens)
        )
        ids = np.full(bounds[-1], pad_id, np.int32)
        ids[concat_ranges(bounds[:-1], n_tokens)] = data.view(
            f"<u{len(data) // n_tokens.sum()}"
        )
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        return columns | {
            "input_ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
        }

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    grouped = packed.repartition("sequence_id").groupBy("sequence_id")
    sequences = grouped.agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    ).select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.start").alias("starts"),
        col("pieces.length").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
    return map_chunks(sequences, pad_sequences, SEQUENCE_SCHEMA, payload="ids")
