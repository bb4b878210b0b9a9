"""Exact substring deduplication using longest previous factor (LPF) arrays.

A corpus-wide suffix array does not fit on one machine, so suffixes are partitioned. Each ``min_bytes`` window is
keyed by an anchor: its minimizer, or smallest n-gram hash. Identical windows have the same anchor, and consecutive
windows sharing an anchor form a piece. Pieces whose anchor occurs only once contain no duplicates, so their bytes
are never fetched. Identical pieces are counted and shuffled once. The remaining pieces are grouped by anchor into
small suffix arrays, which are used to find each window's earlier match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from foliolake.llm.corpus import (
    Columns,
    deduplicate_by_id,
    map_chunks,
    map_groups,
    stash_and_count,
    union_all,
)
from foliolake.llm.strings import (
    lengths_to_bounds,
    get_byte_buffers,
    build_struct_lists,
    parent_indices,
    concat_ranges,
    run_bounds,
    true_runs,
)
from foliolake.llm.suffix_arrays import (
    ngram_hashes,
    longest_previous_factors,
    sliding_minima,
)
from foliolake.operators.joins import lookup_join
from foliolake.runtime import materialize, materialize_with_metrics

# Target number of pieces per suffix array, chosen so its tables fit in the CPU cache.
PIECES_PER_ARRAY = 256
# Skew threshold: an anchor with more distinct pieces has its windows repartitioned using longer anchors.
MAX_PIECES_PER_ANCHOR = 2048
# Anchor lengths as fractions of the window size. At 1.0, pieces sharing an anchor differ only in length.
ANCHOR_SHARES = (0.25, 0.9, 1.0)
HASHING_BYTES = 2**17
# Scratch tables get one file per this many pieces, or one per core. One file per shuffle partition would create
# thousands of small files, and on a mounted directory Hadoop may fork several processes from the executor for each.
PIECES_PER_FILE = 250_000

PIECES = "doc_id bigint, start bigint, windows int, anchor bigint, digest binary, periodic boolean"
RUNS = "doc_id bigint, start bigint, windows int"


def _split_into_pieces(
    min_bytes: int, anchor_bytes: int, batch: pa.RecordBatch
) -> Columns:
    """Split texts, each at offset ``start`` in its document, into pieces. ``periodic`` pieces may repeat internally."""
    data, bounds = get_byte_buffers(batch["text"])
    hashes = ngram_hashes(data, anchor_bytes)
    anchors = sliding_minima(hashes, min_bytes - anchor_bytes + 1)
    window_limits = np.maximum(bounds[1:] - min_bytes + 1, bounds[:-1])
    edges = run_bounds(
        anchors, np.minimum(np.concatenate((bounds, window_limits)), len(anchors))
    )
    row_idx = np.searchsorted(bounds, edges[:-1], side="right") - 1
    # Runs past a text's last window produce no pieces; long runs (e.g. one repeated character) produce several.
    pieces_per_run = np.where(
        edges[:-1] < window_limits[row_idx], -(-np.diff(edges) // min_bytes), 0
    )
    run_idx = parent_indices(lengths_to_bounds(pieces_per_run))
    starts = (
        edges[run_idx]
        + concat_ranges(np.zeros_like(pieces_per_run), pieces_per_run) * min_bytes
    )
    row_idx = row_idx[run_idx]
    n_windows = np.minimum(edges[run_idx + 1] - starts, min_bytes)

    # If the anchor slides out of the window without ending the piece, it occurs at least twice in that piece.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    view = memoryview(data)
    ends = starts + n_windows + min_bytes - 1
    return {
        "doc_id": batch["doc_id"].to_numpy()[row_idx],
        "start": batch["start"].to_numpy()[row_idx] + starts - bounds[row_idx],
        "windows": n_windows,
        "anchor": anchors[starts].view(np.int64),
        "digest": [
            xxhash.xxh3_128_digest(view[a:b])
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        ],
        "periodic": np.searchsorted(anchor_exits, starts + n_windows - 1)
        > np.searchsorted(anchor_exits, starts),
    }


def _repeated_windows(min_bytes: int, keep_first: bool, pieces: pa.Table) -> Columns:
    """Find runs of windows with an earlier match in ``pieces``, including those matches unless ``keep_first``."""
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, bounds = get_byte_buffers(pieces["text"].combine_chunks())
    n_windows = pieces["windows"].to_numpy()
    lengths, sources = longest_previous_factors(
        data, concat_ranges(bounds[:-1], n_windows), min_bytes
    )
    is_duplicate = lengths >= min_bytes
    if not keep_first:
        is_duplicate[sources[is_duplicate]] = True
    window_bounds = lengths_to_bounds(n_windows)
    starts, ends = true_runs(is_duplicate, window_bounds)
    piece_idx = np.searchsorted(window_bounds, starts, side="right") - 1
    return {
        "doc_id": pieces["doc_id"].to_numpy()[piece_idx],
        "start": pieces["start"].to_numpy()[piece_idx]
        + starts
        - window_bounds[piece_idx],
        "windows": ends - starts,
    }


def _filter_shared_anchors(pieces: DataFrame, n_files: int) -> DataFrame:
    """Keep pieces whose anchor repeats within or across pieces, adding the anchor's piece count as ``crowd``."""
    anchor_stats = pieces.groupBy("anchor").agg(
        count("*").alias("crowd"), F.max("periodic").alias("twice")
    )
    shared_anchors = materialize(
        anchor_stats.filter("crowd > 1 OR twice").drop("twice").coalesce(n_files)
    )
    hashed_pieces = pieces.withColumn("place", F.hash("doc_id", "start"))
    return lookup_join(
        hashed_pieces, shared_anchors, ["anchor"], "place", "inner"
    ).drop("place")


def _fetch_piece_bytes(
    pieces: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Attach each piece's bytes. Pieces are grouped by document first so each text is joined only once."""
    fields = ["start", "windows", "anchor"]
    pieces_by_doc = pieces.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("wanted")
    )

    def extract_piece(piece: Column) -> Column:
        text = col("text").substr(piece["start"] + 1, piece["windows"] + min_bytes - 1)
        return struct(*(piece[name].alias(name) for name in fields), text.alias("text"))

    return texts.join(pieces_by_doc, "doc_id").select(
        "doc_id", inline(transform("wanted", extract_piece))
    )


def _repeated_runs(
    texts: DataFrame, min_bytes: int, keep_first: bool
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs that together cover every window to remove."""
    segments = texts.withColumn("start", lit(0).cast("long"))
    n_files = texts.sparkSession.sparkContext.defaultParallelism
    for fraction in ANCHOR_SHARES:
        split_fn = partial(
            _split_into_pieces, min_bytes, math.ceil(fraction * min_bytes)
        )
        all_pieces, n_pieces = stash_and_count(
            map_chunks(segments, split_fn, PIECES, HASHING_BYTES)
        )
        n_files = max(n_files, math.ceil(n_pieces / PIECES_PER_FILE))
        pieces = materialize(
            _filter_shared_anchors(all_pieces, n_files).coalesce(n_files)
        )
        first_occurrence = F.min(
            struct("doc_id", "start", "windows", "anchor", "periodic")
        ).alias("first")
        digest_counts = pieces.groupBy("digest").agg(
            first_occurrence, count("*").alias("n")
        )
        distinct_pieces = materialize(
            digest_counts.select("first.*", "n").coalesce(n_files)
        )
        retained_pieces = (
            distinct_pieces if keep_first else distinct_pieces.filter("n = 1")
        )
        yield pieces.join(retained_pieces, ["doc_id", "start"], "anti").select(
            "doc_id", "start", "windows"
        )

        is_skewed = (col("crowd") > MAX_PIECES_PER_ANCHOR) & lit(fraction < 1)
        metrics = {"crowded": count_if(is_skewed), "others": count_if(~is_skewed)}
        candidates, counts = materialize_with_metrics(
            _filter_shared_anchors(distinct_pieces, n_files).coalesce(n_files), metrics
        )
        bucket = pmod(xxhash64("anchor"), lit(counts["others"] // PIECES_PER_ARRAY + 1))
        grouped = (
            _fetch_piece_bytes(candidates.filter(~is_skewed), texts, min_bytes)
            .withColumn("anchor", bucket)
            .groupBy("anchor")
        )
        yield map_groups(
            grouped, partial(_repeated_windows, min_bytes, keep_first), RUNS
        )
        if not counts["crowded"]:
            return
        segments = _fetch_piece_bytes(
            candidates.filter(is_skewed), texts, min_bytes
        ).coalesce(n_files)


def _remove_spans(min_bytes: int, batch: pa.RecordBatch) -> Columns:
    data, bounds = get_byte_buffers(batch["text"])
    runs = batch["runs"].flatten()
    run_starts = (
        bounds[batch["runs"].value_parent_indices().to_numpy()]
        + runs.field("start").to_numpy()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, run_starts, 1)
    np.add.at(
        coverage_deltas,
        run_starts + runs.field("windows").to_numpy() + min_bytes - 1,
        -1,
    )
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
    starts, ends = true_runs(is_removed, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    doc_offsets = bounds[parent_indices(span_bounds)]
    removed_before = lengths_to_bounds(ends - starts)[span_bounds]
    buffers = [
        None,
        pa.py_buffer(bounds - removed_before),
        pa.py_buffer(data[~is_removed]),
    ]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": np.diff(bounds),
        "removed_spans": build_struct_lists(
            span_bounds, start=starts - doc_offsets, end=ends - doc_offsets
        ),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(batch), buffers),
    }


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. If ``keep_first`` is false, the first occurrence is
    removed too. Matches may overlap, never cross document boundaries, and are computed on the original input.

    Returns ``doc_id``, ``n_bytes``, the maximal ``removed_spans`` and the remaining bytes as ``kept``. A span may
    split a multi-byte character, so pass ``kept`` through ``make_valid_utf8`` before using it as text.

    Null text is treated as empty. Rows with a null id are dropped; for duplicate ids, the greatest text is used.
    Other columns are ignored, and empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte")
    text_bytes = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), text_bytes))
    runs = union_all(list(_repeated_runs(texts, min_bytes, keep_first)))
    runs_by_doc = runs.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("runs")
    )
    schema = "doc_id bigint, n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary"
    return map_chunks(
        texts.join(runs_by_doc, "doc_id", "left"),
        partial(_remove_spans, min_bytes),
        schema,
    )
