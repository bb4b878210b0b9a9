from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from foliolake.llm import corpus, jaccard
from foliolake.llm.components import connected_components
from foliolake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_edges,
)
from foliolake.llm.shingles import Partitioning
from foliolake.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    lower_ascii,
    generate_words,
    split_on_whitespace,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def shingles(text, shingle_size):
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def brute_force_similar_pairs(texts, config):
    sets = [shingles(text, config.shingle_words) for text in texts]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    pairs = [
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in overlaps
        if overlap
    ]
    return sets, [pair for pair in pairs if 100 * pair[2] >= config.percent * pair[3]]


def generate_near_duplicate_corpus(seed):
    """Generate near-duplicates above and below any threshold, edit chains, prefixes, a large cluster and boilerplate."""
    rng = random.Random(seed)
    word_lists = []
    for length in (3, 6, 11, 17, 30, 45, 70, 110, 260, 900):
        base = generate_words(rng, length)
        word_lists += [
            apply_random_edits(rng, base, rng.randint(0, 1 + length // 30))
            for _ in range(9)
        ]
    chain, cluster_base, boilerplate, prefix_base = (
        generate_words(rng, length) for length in (150, 120, 80, 90)
    )
    word_lists += [chain := apply_random_edits(rng, chain, 2) for _ in range(30)]
    word_lists += [
        apply_random_edits(rng, cluster_base, rng.randint(0, 5)) for _ in range(200)
    ]
    word_lists += [
        boilerplate + generate_words(rng, rng.randint(1, 40)) for _ in range(80)
    ]
    word_lists += [prefix_base[:length] for length in range(1, 90, 2)]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.fixture(params=["defaults", "deletions, small tiles, no broadcasts"])
def settings(request, monkeypatch, set_option):
    if request.param != "defaults":
        monkeypatch.setattr(jaccard, "CANDIDATES_PER_PROBE", 0)
        monkeypatch.setattr(jaccard, "TILE_SETS", 24)
        monkeypatch.setattr(corpus, "BROADCAST_ROWS", -1)
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    return (
        (1, SimilarityConfig(4, 85))
        if request.param == "defaults"
        else (2, SimilarityConfig(3, 80))
    )


def test_components_match_brute_force(spark, settings):
    seed, config = settings
    texts = generate_near_duplicate_corpus(seed)
    sets, pairs = brute_force_similar_pairs(texts, config)
    roots = find_connected_components(range(len(texts)), [pair[:2] for pair in pairs])
    expected = [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert (
        sorted(collect_tuples(jaccard_components(documents(spark, texts), config)))
        == expected
    )


def test_finds_all_edges_between_distinct_shingle_sets(spark, settings):
    seed, config = settings
    texts = generate_near_duplicate_corpus(seed + 10)
    sets, pairs = brute_force_similar_pairs(texts, config)
    class_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    edges, membership = jaccard_edges(documents(spark, texts), config)
    assert sorted(collect_tuples(edges)) == [
        pair for pair in pairs if all(class_ids[node] == node for node in pair[:2])
    ]
    assert sorted(collect_tuples(membership, "doc_id", "class_id")) == list(
        enumerate(class_ids)
    )


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 100])
def test_similar_sets_share_enough_probes_in_some_band(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 60), *rng.integers(60, 2000, 60)]:
        hashes = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = union_size * (100 - percent) // 100
        n_left_only = rng.integers(diff_size + 1)
        sets = [
            hashes[: union_size - diff_size + n_left_only],
            np.delete(hashes, np.arange(n_left_only) + union_size - diff_size),
        ]
        entries = Partitioning(percent).signatures(sets, deletions=True)
        band_mask = entries["band"] == min(
            entries["band"][entries["row"] == row].max() for row in (0, 1)
        )
        is_whole = entries["whole"]
        signature = entries["signature"]
        for row in (0, 1):
            row_mask = band_mask & (entries["row"] == row)
            other_mask = band_mask & (entries["row"] != row)
            matches_whole = np.isin(signature, signature[other_mask & is_whole])
            exact_matches = row_mask & is_whole & matches_whole
            near_matches = row_mask & np.where(
                is_whole, np.isin(signature, signature[other_mask]), matches_whole
            )
            n_missing = (
                2 * entries["segments"][row_mask][0]
                - exact_matches.sum()
                - len(set(entries["segment"][near_matches]))
            )
            assert (
                n_missing
                < entries["needed"][row_mask][0]
                <= entries["segments"][row_mask][0]
            )


def test_handles_long_texts_duplicate_ids_and_conflicting_columns(spark):
    rng = random.Random(3)
    words = generate_words(rng, 200_000)
    extra_docs = create_local_df(
        spark,
        [(3, " ".join(apply_random_edits(rng, words, 900))), (4, "apart")],
        "doc_id bigint, text string",
    )
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, " ".join(words)).union(extra_docs),
        "component_id",
        "size",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(collect_tuples(deduplicated_df, "doc_id", "size")) == [
        (1, "other"),
        (4, "other"),
    ]


def test_empty_input_has_no_components(spark):
    assert collect_tuples(jaccard_components(documents(spark, []))) == []


def test_connected_components_of_path_and_star_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(500, 900)),
        (1000, 1000),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    assert dict(collect_tuples(result_df)) == {
        node: root for node, root in roots.items() if node != root
    }


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=0)
