"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe.

Two similar sets differ in fewer than ``needed`` shingles. Each set allocates ``needed`` probes across its segments:
a segment's first probe finds exact matches, and its second finds segments that differ by one shingle. By the
pigeonhole principle, any such allocation finds every similar set, so we choose the probes with the shortest posting
lists. (Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015.)

1. Prune sets with ``needed`` segments that occur in no other set. This eliminates most of a corpus.
2. Materialize and deduplicate the remaining sets, then probe their whole segments.
3. For sets with too many candidates, also index one-deletion neighbourhoods and reallocate the probes.
4. Verify each probing set exactly against its selected posting lists, in tiles of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foliolake.llm.components import connected_components, relabel
from foliolake.llm.corpus import (
    Columns,
    deduplicate_by_id,
    fetch_by_id,
    join_by_id,
    map_chunks,
    map_groups,
    union_all,
    sanitize_text,
)
from foliolake.llm.shingles import (
    Partitioning,
    intersection_sizes,
    shingle_sets,
    spanning_forest_edges,
    unpack_sets,
)
from foliolake.operators.joins import lookup_join
from foliolake.runtime import quoted, materialize, materialize_with_metrics

# Index a set's one-deletion neighbourhoods if whole segments yield more than this many candidates per probe.
CANDIDATES_PER_PROBE = 32
# Approximate limits on the number of sets and the total number of shingles on each side of a tile.
TILE_SETS, TILE_SHINGLES = 512, 2**19

ENTRY = "doc_id bigint, size int, band int, needed int, signature bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity of at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent"
            )


@dataclass(frozen=True)
class _Candidates:
    """Candidates that passed filtering and need exact verification.

    ``membership`` maps each document to its ``class_id``, the smallest id with the same non-empty set, and ``sets``
    holds the classes that may have a match. ``lists`` holds the probed posting lists, each keyed by a representative
    member, its ``pivot``. Any two similar classes share a pivot, with at least one of them marked ``probing``.
    """

    membership: DataFrame
    sets: DataFrame
    lists: DataFrame


def _build_index_entries(
    percent: int, deletions: bool, sets: list[np.ndarray], metadata: pa.RecordBatch
) -> Columns:
    """Build inverted index entries and attach each set's ``metadata`` columns to its entries."""
    entries = Partitioning(percent).signatures(sets, deletions)
    return entries | {
        name: metadata[name].to_numpy()[entries["row"]]
        for name in metadata.schema.names
    }


def _prefilter_documents(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find documents with segments that occur in no other document.

    Return the set ``size``, the unique segment count (``own``) and whether the document can be pruned (``settled``).
    """

    def index_segments(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        return _build_index_entries(
            similarity.percent, False, sets, batch.select(["doc_id"])
        )

    entries = map_chunks(texts, index_segments, f"{ENTRY}, bands int")
    group_cols = ["doc_id", "size", "bands", "band", "needed"]
    signature_counts = entries.groupBy("signature").agg(
        F.count("*").alias("sets"), *(F.max(c).alias(c) for c in group_cols)
    )
    per_band = (
        signature_counts.filter("sets = 1")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("own"))
    )
    can_prune = count_if(col("own") >= col("needed")) == F.max("bands")
    return materialize(
        per_band.groupBy("doc_id", "size").agg(
            F.max("own").alias("own"), can_prune.alias("settled")
        )
    )


def _materialize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize each text's ``shingles`` with the set size and a ``digest`` for deduplication."""

    def serialize_sets(batch: pa.RecordBatch) -> Columns:
        serialized = [
            shingles.tobytes()
            for shingles in shingle_sets(batch["text"], shingle_words)
        ]
        return {
            "doc_id": batch["doc_id"],
            "oddity": batch["oddity"],
            "size": [len(shingles) // 8 for shingles in serialized],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in serialized],
            "shingles": serialized,
        }

    return materialize(
        map_chunks(
            texts,
            serialize_sets,
            "doc_id bigint, oddity double, size int, digest binary, shingles binary",
        )
    )


def _matched_entries(sets: DataFrame, percent: int, deletions: bool) -> DataFrame:
    """Return index entries that can match another set, with the length and pivot of their posting lists.

    Each signature has a whole-segment list and a one-deletion list. A list's pivot is the member with the lowest
    outlier score (``oddity``), as it is the most likely to be similar to all the others.
    """

    def index_batch(batch: pa.RecordBatch) -> Columns:
        return _build_index_entries(
            percent,
            deletions,
            unpack_sets(batch["shingles"]),
            batch.select(["doc_id", "oddity"]),
        )

    schema = f"{ENTRY}, oddity double, segments int, segment int, whole boolean"
    entries = map_chunks(
        sets.select("doc_id", "oddity", "shingles"),
        index_batch,
        schema,
        payload="shingles",
    )
    is_whole = col("whole")
    posting_stats = entries.groupBy("signature").agg(
        count_if(is_whole).alias("n_whole"),
        count_if(~is_whole).alias("n_shortened"),
        min_by("doc_id", when(is_whole, col("oddity"))).alias("whole_pivot"),
        min_by("doc_id", when(~is_whole, col("oddity"))).alias("shortened_pivot"),
    )
    matched = materialize(
        posting_stats.filter("n_whole > 0 AND n_whole + n_shortened > 1")
    )
    return materialize(
        lookup_join(entries.drop("oddity"), matched, ["signature"], "doc_id", "inner")
    )


def _estimate_probe_costs(matched: DataFrame) -> DataFrame:
    """Return the available probes, cheapest first, and the number of zero-cost segments for each set and band."""
    is_whole = col("whole")
    group_cols = ["doc_id", "band", "needed", "segments"]
    costs = matched.groupBy(*group_cols, "segment").agg(
        F.sum(when(is_whole, col("n_whole") - 1).otherwise(0)).alias("equal"),
        F.sum(when(is_whole, col("n_shortened")).otherwise(col("n_whole"))).alias(
            "near"
        ),
    )

    def build_probe(depth: int, sort_key: Column, cost_col: str) -> Column:
        return struct(
            sort_key.alias("price"),
            "segment",
            lit(depth).alias("depth"),
            col(cost_col).alias("cost"),
        )

    # A segment's second probe requires its first, so it must never sort ahead of it.
    probes = array(
        build_probe(1, col("equal"), "equal"),
        build_probe(2, greatest("equal", "near"), "near"),
    )
    return costs.groupBy(*group_cols).agg(
        sort_array(flatten(collect_list(probes))).alias("offers"),
        (col("segments") - F.count("*")).alias("unmatched"),
    )


def _allocate_probes(matched: DataFrame, depth: int) -> DataFrame:
    """Select the cheapest probes per set and band, up to ``depth`` per segment. ``dear`` flags a high total cost."""
    eligible = F.filter("offers", lambda probe: probe["depth"] <= depth)
    n_remaining = greatest(col("needed") - depth * col("unmatched"), lit(0)).cast("int")
    allocations = _estimate_probe_costs(matched).select(
        "doc_id", "band", "needed", F.slice(eligible, 1, n_remaining).alias("probes")
    )
    cost = aggregate(
        "probes", lit(0).cast("long"), lambda total, probe: total + probe["cost"]
    )
    return allocations.select(
        "doc_id",
        "band",
        "probes",
        (cost > CANDIDATES_PER_PROBE * col("needed")).alias("dear"),
    )


def _probed_posting_lists(matched: DataFrame, allocations: DataFrame) -> DataFrame:
    """Return a row for each set that probes a posting list and for each member of a probed list."""
    depths = allocations.select("doc_id", "band", inline("probes")).select(
        "doc_id", "band", "segment", "depth"
    )
    # Depth 1 matches whole segments to each other. Depth 2 matches them to one-deletion variants, in both directions.
    is_first = col("depth") == 1
    is_whole = col("whole")
    probes = matched.join(depths, ["doc_id", "band", "segment"]).filter(
        is_whole | ~is_first
    )
    pivot = (
        when(is_whole, col("whole_pivot"))
        .otherwise(col("shortened_pivot"))
        .alias("pivot")
    )
    posting_cols = ["signature", "whole", pivot, "doc_id", "size"]
    probes = materialize(
        probes.withColumn("whole", is_first | ~is_whole)
        .select(*posting_cols)
        .dropna(subset="pivot")
    )
    probed_keys = probes.select("signature", "whole").distinct()
    members = lookup_join(
        matched.select(*posting_cols),
        probed_keys,
        ["signature", "whole"],
        "doc_id",
        "semi",
    )
    return probes.withColumn("probing", lit(True)).unionByName(
        members.withColumn("probing", lit(False))
    )


def _build_candidate_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Return one row per pivot and set, with a ``probing`` flag and a posting list occurrence count (``votes``)."""
    matched = _matched_entries(sets, percent, deletions=False)
    allocations, metrics = materialize_with_metrics(
        _allocate_probes(matched, depth=1), {"dear": count_if("dear")}
    )
    postings = _probed_posting_lists(matched, allocations.filter("NOT dear"))
    if metrics["dear"]:
        # Pairs involving a low-cost set are already covered, so only match the expensive sets against each other.
        expensive = allocations.filter("dear").select("doc_id", "band")
        matched = _matched_entries(
            join_by_id(sets, expensive, "semi"), percent, deletions=True
        )
        allocations = _allocate_probes(matched, depth=2).join(
            expensive, ["doc_id", "band"], "semi"
        )
        postings = postings.unionByName(_probed_posting_lists(matched, allocations))
    grouped = postings.groupBy("pivot", "doc_id", "size")
    return materialize(
        grouped.agg(F.max("probing").alias("probing"), F.count("*").alias("votes"))
    )


def _generate_candidates(docs: DataFrame, similarity: SimilarityConfig) -> _Candidates:
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    prefilter_stats = _prefilter_documents(texts, similarity)
    # Score each set by its number of unique segments, with a hash as the tiebreaker.
    outlier_score = coalesce("own", lit(0)) + xxhash64("doc_id") / 2.0**65
    unpruned = (
        texts.select("doc_id")
        .join(prefilter_stats, "doc_id", "left")
        .filter("settled IS NOT TRUE")
    )
    candidate_texts = join_by_id(
        texts, unpruned.select("doc_id", outlier_score.alias("oddity"))
    )
    shingled = _materialize_shingle_sets(candidate_texts, similarity.shingle_words)

    classes = materialize(
        shingled.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"))
    )
    doc_classes = lookup_join(
        shingled.select("doc_id", "size", "digest"), classes, ["digest"], "doc_id"
    )
    membership = doc_classes.unionByName(
        prefilter_stats.filter("settled"), allowMissingColumns=True
    ).select(
        "doc_id",
        col("size").cast("long").alias("n_shingles"),
        coalesce("class_id", "doc_id").alias("class_id"),
    )
    sets = join_by_id(shingled, classes.select(col("class_id").alias("doc_id")), "semi")
    return _Candidates(
        membership, sets, _build_candidate_lists(sets, similarity.percent)
    )


def _similar_pairs(percent: int, tile: pa.Table) -> Columns:
    """Return the labels, intersection size and union size of a tile's left-right pairs that meet the threshold."""
    sets = unpack_sets(tile["shingles"])
    labels = tile["label"].to_numpy()
    sizes = np.array([len(shingles) for shingles in sets])
    is_left = tile["is_left"].to_numpy()
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(~is_left)
    n_shared = np.zeros((len(left), len(right)), np.int64)
    if n_shared.size:
        n_shared = intersection_sizes(
            [sets[row] for row in left], [sets[row] for row in right]
        )
    n_union = sizes[left, None] + sizes[right] - n_shared
    a, b = np.nonzero(
        (100 * n_shared >= percent * n_union) & (labels[left, None] != labels[right])
    )
    return {
        "a": labels[left[a]],
        "b": labels[right[b]],
        "n_shared": n_shared[a, b],
        "n_union": n_union[a, b],
    }


def _spanning_pairs(percent: int, tile: pa.Table) -> Columns:
    pairs = _similar_pairs(percent, tile)
    return dict(zip("ab", spanning_forest_edges(pairs["a"], pairs["b"]), strict=True))


def _verify_candidates(
    sides: DataFrame, sets: DataFrame, compare: partial[Columns], schema: str
) -> DataFrame:
    """Compare the left (``is_left``) and right sets within each ``job``, splitting large jobs into tiles."""
    is_left = col("is_left")
    weight = greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_SETS))
    grid_sizes = sides.groupBy("job").agg(
        ceil(F.sum(when(is_left, weight))).alias("rows"),
        ceil(F.sum(when(~is_left, weight))).alias("columns"),
    )
    with_grid = lookup_join(sides, grid_sizes.dropna(), ["job"], "doc_id", "inner")
    n_rows = col("rows")
    n_columns = col("columns")
    row, column = (pmod(xxhash64("doc_id"), count) for count in (n_rows, n_columns))
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    column_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    tiles = explode(when(is_left, row_tiles).otherwise(column_tiles))
    tile_assignments = with_grid.select(
        "job", tiles.alias("tile"), "is_left", "doc_id", "label"
    )

    # The pivot of a large group is a hot key because every tile in the group needs it.
    tile_groups = fetch_by_id(
        sets.select("doc_id", "shingles"), tile_assignments, "tile"
    ).groupBy("job", "tile")
    return map_groups(tile_groups, compare, schema)


def _comparison_side(
    rows: DataFrame, job: Column, is_left: bool, label_col: str = "doc_id"
) -> DataFrame:
    return rows.select(
        job.alias("job"),
        lit(is_left).alias("is_left"),
        "doc_id",
        "size",
        col(label_col).alias("label"),
    )


def _find_verified_components(
    candidates: _Candidates, percent: int, sides: list[DataFrame]
) -> DataFrame:
    """Find connected components of the labels in ``sides``. Each tile emits only a spanning forest of its matches."""
    edges = _verify_candidates(
        materialize(union_all(sides)),
        candidates.sets,
        partial(_spanning_pairs, percent),
        "a bigint, b bigint",
    )
    return connected_components(edges)


def _build_star_components(candidates: _Candidates, percent: int) -> DataFrame:
    """Build initial (star) components by comparing each set with its most frequent pivot."""
    pivot = col("pivot")
    top_pivot = F.max(struct("votes", "pivot"))["pivot"]
    members = (
        candidates.lists.filter("doc_id != pivot")
        .groupBy("doc_id", "size")
        .agg(top_pivot.alias("pivot"))
    )
    pivots = candidates.lists.filter("doc_id = pivot")
    return _find_verified_components(
        candidates,
        percent,
        [
            _comparison_side(pivots, pivot, True),
            _comparison_side(members, pivot, False),
        ],
    )


def _merge_star_components(
    candidates: _Candidates, percent: int, stars: DataFrame
) -> DataFrame:
    """Merge star components by verifying all candidate pairs not already contained in their pivot's star.

    The candidate lists of all pivots in a star are combined. Probing sets outside the star are compared with the
    entire combined list, and probing sets inside it are compared with the non-probing sets outside it.
    """
    labelled = relabel(candidates.lists, "pivot", stars).join(stars, "doc_id", "left")
    grouped = labelled.groupBy(
        "pivot", "doc_id", "size", coalesce("component_id", "doc_id").alias("star")
    )
    members = materialize(grouped.agg(F.max("probing").alias("probing")))
    in_star = col("star") == col("pivot")
    is_probing = col("probing")
    inward_job, outward_job = (
        struct("pivot", lit(direction).alias("way"))
        for direction in ("inward", "outward")
    )
    sides = [
        _comparison_side(
            members.filter(~in_star & is_probing), inward_job, True, "star"
        ),
        _comparison_side(members, inward_job, False, "star"),
        _comparison_side(
            members.filter(in_star & is_probing), outward_job, True, "star"
        ),
        _comparison_side(
            members.filter(~in_star & ~is_probing), outward_job, False, "star"
        ),
    ]
    return _find_verified_components(candidates, percent, sides)


def jaccard_edges(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and the document-to-set membership table.

    Edges have ``class_a < class_b``, ``n_shared`` and ``n_union``. The membership table has ``doc_id``,
    ``n_shingles`` and ``class_id``, the smallest id with the same set. Nulls, short texts and duplicate ids are handled
    as in ``jaccard_components``. Prefer that function unless you need the individual edges of large groups.
    """
    candidates = _generate_candidates(docs, similarity)
    pivot = col("pivot")
    sides = _comparison_side(candidates.lists.filter("probing"), pivot, True).union(
        _comparison_side(candidates.lists, pivot, False)
    )
    compare = partial(_similar_pairs, similarity.percent)
    pairs = _verify_candidates(
        sides,
        candidates.sets,
        compare,
        "a bigint, b bigint, n_shared bigint, n_union bigint",
    )
    ordered_ids = [
        least("a", "b").alias("class_a"),
        greatest("a", "b").alias("class_b"),
    ]
    return (
        pairs.select(*ordered_ids, "n_shared", "n_union").distinct(),
        candidates.membership,
    )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    Words are split on ASCII whitespace, and A to Z are lowercased. Shingles are compared by 64-bit hashes.

    Each set is first compared with its most frequent pivot, which connects a group of near-duplicates in linear
    time. The second pass compares only candidates that are still in different components. This finds every edge
    that could change a component without enumerating all pairs within a group.

    A text that is null or has no words has no shingles and forms a singleton component. A text shorter than the
    shingle size yields one shingle. Rows with null ids are dropped, and duplicate ids keep the greatest text.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    candidates = _generate_candidates(docs, similarity)
    stars = _build_star_components(candidates, similarity.percent)
    merged_stars = _merge_star_components(candidates, similarity.percent, stars)
    classes = candidates.membership.withColumnRenamed("class_id", "component_id")
    components = relabel(
        relabel(classes, "component_id", stars), "component_id", merged_stars
    )
    return components.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Nulls, short texts and duplicate ids are handled as in ``jaccard_components``.
    """
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        jaccard_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_by_id(docs, duplicate_ids, "anti").select(*map(quoted, docs.columns))
