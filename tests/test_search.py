from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from foliolake.operators import retrieval
from foliolake.operators.clustering import assign_clusters, fit_clusters
from foliolake.operators.retrieval import (
    compute_cosine_scores,
    filter_non_blank_questions,
    retrieve_top_k,
)
from foliolake.plans.search_index import (
    build_search_index,
    build_topic_map,
    search_stored_index,
)
from foliolake.queries import search
from foliolake.queries.reports import COLLAPSED_TEXT_SQL, NEWEST_DOWNLOADS_SQL
from foliolake.sources import tables
from foliolake.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    read_input_rows,
    get_physical_plan,
    run_sql,
    make_input_df,
    compute_term_counts,
    collect_tuples,
)

EMBEDDING_DIM = 24
INVALID_VECTORS = [
    None,
    [],
    [1.0] * 3,
    [0.0] * EMBEDDING_DIM,
    [math.nan] * EMBEDDING_DIM,
    [math.inf] * EMBEDDING_DIM,
    [None] + [1.0] * (EMBEDDING_DIM - 1),
]


def generate_random_vectors(count, seed):
    return (
        np.random.default_rng(seed)
        .normal(size=(count, EMBEDDING_DIM))
        .astype(np.float32)
        .tolist()
    )


def make_chunk_vectors_df(spark, vectors):
    rows = [
        {
            "chunk_id": key,
            "project_id": f"P{len(key)}",
            "text": f"text of {key}",
            "embedding": vector,
        }
        for key, vector in vectors.items()
    ]
    return make_input_df(spark, "chunk_vectors", rows)


def make_questions_df(spark, vectors):
    rows = [
        {"question_id": key, "embedding": vector} for key, vector in vectors.items()
    ]
    return make_input_df(spark, "golden_questions", rows)


def normalize_vectors(vectors, dim=EMBEDDING_DIM):
    arrays = {
        key: np.array(vector, float)
        for key, vector in vectors.items()
        if vector and len(vector) == dim
    }
    valid_arrays = {
        key: array
        for key, array in arrays.items()
        if np.isfinite(array).all() and array.any()
    }
    return {key: array / np.linalg.norm(array) for key, array in valid_arrays.items()}


def brute_force_search(questions, chunks, dim=EMBEDDING_DIM):
    """Return the cosine similarity of every valid chunk to each valid question, in descending order."""
    chunk_vectors = normalize_vectors(chunks, dim)

    def rank_chunks(query_vector):
        scores = [
            (key, float((vector * query_vector).sum()))
            for key, vector in chunk_vectors.items()
        ]
        return dict(sorted(scores, key=lambda hit: (-hit[1], hit[0])))

    return {
        question: rank_chunks(vector)
        for question, vector in normalize_vectors(questions, dim).items()
    }


def chunk_ids(ranked, k=None):
    return {question: list(scores)[:k] for question, scores in ranked.items()}


def group_hits_by_question(hits_df):
    ranked = defaultdict(dict)
    for question, rank, chunk, score in sorted(
        collect_tuples(hits_df, "question_id", "rank", "chunk_id", "score")
    ):
        ranked[question][chunk] = score
        assert rank == len(ranked[question])
    return ranked


def compute_recall(actual, expected):
    """Validate hits against the exact scores and return recall@5, counting ties with the fifth score as correct."""
    assert actual.keys() == expected.keys()
    in_top_k = []
    for question, scores in actual.items():
        top_scores = list(expected[question].values())[:5]
        assert len(scores) == len(top_scores) and list(scores.values()) == sorted(
            scores.values(), reverse=True
        )
        assert scores == pytest.approx(
            {chunk: expected[question][chunk] for chunk in scores}, abs=1e-12
        )
        in_top_k += [score >= top_scores[-1] - 1e-9 for score in scores.values()]
    return np.mean(in_top_k)


def read_stored_vectors(scale):
    chunks = {
        row["chunk_id"]: row["embedding"]
        for row in read_input_rows(data_dir(scale), "chunk_vectors")
    }
    question_rows = [
        row
        for row in read_input_rows(data_dir(scale), "golden_questions")
        if (row["question"] or "").strip()
    ]
    return {row["question_id"]: row["embedding"] for row in question_rows}, chunks


@pytest.fixture(scope="module")
def chunks():
    """Return random vectors, a third of them identical, plus one of each kind of invalid vector."""
    vectors = (
        generate_random_vectors(2000, 1)
        + generate_random_vectors(1, 2) * 1000
        + INVALID_VECTORS
    )
    return {
        f"c{index}": vectors[index]
        for index in np.random.default_rng(0).permutation(len(vectors))
    }


@pytest.fixture(scope="module")
def questions():
    return dict(enumerate(generate_random_vectors(20, 2) + INVALID_VECTORS))


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("max_broadcast", [4096, 6])
def test_top_k_is_exact_and_breaks_ties_by_chunk_id(
    spark, monkeypatch, questions, chunks, partitions, max_broadcast
):
    monkeypatch.setattr(retrieval, "TILE_CHUNKS", 700)
    corpus_df = make_chunk_vectors_df(spark, chunks).repartition(partitions)
    questions_df = make_questions_df(spark, questions)
    hits_df = retrieve_top_k(
        questions_df,
        corpus_df,
        with_text=True,
        width=EMBEDDING_DIM,
        max_broadcast=max_broadcast,
    )
    actual = group_hits_by_question(hits_df)
    expected = brute_force_search(questions, chunks)
    assert chunk_ids(actual) == chunk_ids(expected, 5)
    assert compute_recall(actual, expected) == 1
    assert all(
        text == f"text of {key}"
        for key, text in collect_tuples(hits_df, "chunk_id", "text")
    )


@pytest.mark.parametrize("max_broadcast", [4096, 6])
def test_filter_is_applied_before_top_k(spark, questions, chunks, max_broadcast):
    project_ids = when(col("question_id") > 0, lit(["P2", "absent", None]))
    questions_df = make_questions_df(spark, questions).withColumn(
        "project_id", project_ids
    )
    corpus_df = make_chunk_vectors_df(spark, chunks)
    hits_df = retrieve_top_k(
        questions_df,
        corpus_df,
        50,
        within="project_id",
        width=EMBEDDING_DIM,
        max_broadcast=max_broadcast,
    )
    expected = brute_force_search(
        questions, {key: vector for key, vector in chunks.items() if len(key) == 2}
    )
    del expected[0]
    assert chunk_ids(group_hits_by_question(hits_df)) == chunk_ids(expected)


def test_blockwise_search_matches_broadcast_with_skewed_filters(
    spark, monkeypatch, set_option, questions, chunks
):
    monkeypatch.setattr(retrieval, "TILE_CHUNKS", 300)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    project_ids = expr("slice(array('P3', 'P5', 'P4', 'P5'), 1, int(question_id % 5))")
    questions_df = make_questions_df(spark, questions).withColumn(
        "project_id", project_ids
    )
    corpus_df = make_chunk_vectors_df(spark, chunks)
    broadcast_hits, blockwise_hits = (
        collect_tuples(
            retrieve_top_k(
                questions_df,
                corpus_df,
                within="project_id",
                width=EMBEDDING_DIM,
                max_broadcast=n,
            )
        )
        for n in (4096, 4)
    )
    assert len(broadcast_hits) == 16 * 5
    assert_same_rows(blockwise_hits, broadcast_hits)


def test_zero_vectors_score_zero_only_with_an_epsilon(spark):
    corpus_df = make_chunk_vectors_df(
        spark, {"b": [0.0, 0.0], "a": [-2.0, 0.0], "c": [5.0, 0.0]}
    )
    questions_df = make_questions_df(spark, {1: [1.0, 0.0], 2: [0.0, 0.0]})
    assert group_hits_by_question(retrieve_top_k(questions_df, corpus_df, width=2)) == {
        1: {"c": 1.0, "a": -1.0}
    }
    eps_hits = group_hits_by_question(
        retrieve_top_k(questions_df, corpus_df, eps=1e-9, width=2)
    )
    assert (list(eps_hits[1]), list(eps_hits[2].items())) == (
        ["c", "b", "a"],
        [("a", 0.0), ("b", 0.0), ("c", 0.0)],
    )


def test_single_query_cosine_scores_match_brute_force(spark, questions, chunks):
    scores = dict(
        collect_tuples(
            compute_cosine_scores(questions[3], make_chunk_vectors_df(spark, chunks)),
            "chunk_id",
            "score",
        )
    )
    assert scores == pytest.approx(
        brute_force_search({3: questions[3]}, chunks)[3], abs=1e-12
    )
    with pytest.raises(ValueError, match="query vector"):
        compute_cosine_scores([0.0], make_chunk_vectors_df(spark, {}))


def test_text_search_equals_brute_force(spark):
    folder = data_dir("sf0.001")
    latest_sql = NEWEST_DOWNLOADS_SQL.format(key="doc_id")
    texts = run_sql(
        folder, f"SELECT doc_id, {COLLAPSED_TEXT_SQL} AS text FROM ({latest_sql})"
    )
    chunk_vectors = {
        f"{row['doc_id']}_{start // 600}": compute_term_counts(
            row["text"][start : start + 800]
        )
        for row in texts.to_pylist()
        for start in range(0, len(row["text"] or ""), 600)
    }
    question_vectors = {
        row["question_id"]: compute_term_counts(row["question"] or "")
        for row in read_input_rows(folder, "golden_questions")
    }
    assert (
        compute_recall(
            group_hits_by_question(search.report_text_search(spark, folder)),
            brute_force_search(question_vectors, chunk_vectors, 1024),
        )
        == 1
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_search_has_high_recall_and_is_deterministic(spark, scale):
    actual = group_hits_by_question(
        search.approximate_retrieval(spark, data_dir(scale))
    )
    assert (
        compute_recall(actual, brute_force_search(*read_stored_vectors(scale), 1024))
        >= 0.95
    )
    assert (
        group_hits_by_question(search.approximate_retrieval(spark, data_dir(scale)))
        == actual
    )


def test_index_maintains_recall_on_random_vectors(spark, lake, questions, chunks):
    build_search_index(lake, make_chunk_vectors_df(spark, chunks), EMBEDDING_DIM)
    hits_df = search_stored_index(
        lake, make_questions_df(spark, questions), width=EMBEDDING_DIM
    )
    assert (
        compute_recall(
            group_hits_by_question(hits_df), brute_force_search(questions, chunks)
        )
        >= 0.9
    )
    assert lake.read(tables.SEARCH_VECTORS).count() == len(chunks) - len(
        INVALID_VECTORS
    )
    pruned_hits_df = search_stored_index(
        lake, make_questions_df(spark, {1: questions[1]}), probes=5, width=EMBEDDING_DIM
    )
    assert "PartitionFilters: [cell" in get_physical_plan(pruned_hits_df)


def test_search_probes_small_fraction_of_clusters(spark, lake):
    folder = data_dir("sf0.1")
    build_search_index(lake, read_input(spark, folder, "chunk_vectors"))
    hits_df = search_stored_index(
        lake, filter_non_blank_questions(read_input(spark, folder, "golden_questions"))
    )
    assert (
        compute_recall(
            group_hits_by_question(hits_df),
            brute_force_search(*read_stored_vectors("sf0.1"), 1024),
        )
        >= 0.95
    )
    assert (
        lake.progress(tables.SEARCH_CELLS)["probes"]
        <= lake.read(tables.SEARCH_CELLS).count() / 5
    )


def test_clustering_logs_non_convergence(spark, chunks, caplog):
    fit_clusters(
        make_chunk_vectors_df(spark, chunks), 4, max_passes=1, width=EMBEDDING_DIM
    )
    assert "not settled" in caplog.text


@pytest.mark.parametrize("usable", [0, 1, 3])
def test_tiny_indexes(spark, lake, questions, usable):
    corpus_df = make_chunk_vectors_df(
        spark,
        {
            f"c{n}": vector
            for n, vector in enumerate(
                generate_random_vectors(usable, 4) + INVALID_VECTORS
            )
        },
    )
    build_search_index(lake, corpus_df, EMBEDDING_DIM)
    assert (
        search_stored_index(
            lake, make_questions_df(spark, questions), width=EMBEDDING_DIM
        ).count()
        == 20 * usable
    )
    assert (
        collect_tuples(
            build_topic_map(lake, corpus_df, width=EMBEDDING_DIM), "distance"
        )
        == [(pytest.approx(0, abs=1e-12),)] * usable
    )


def assert_is_stable_grouping(assignments, unit_vectors):
    cluster_by_chunk = {row["chunk_id"]: row["cell"] for row in assignments}
    assert (
        len(assignments) == len(unit_vectors)
        and 16 <= len(set(cluster_by_chunk.values())) <= 32
    )
    centroids = {
        cluster: np.mean(
            [
                unit_vectors[key]
                for key in unit_vectors
                if cluster_by_chunk[key] == cluster
            ],
            axis=0,
        )
        for cluster in set(cluster_by_chunk.values())
    }
    centroid_matrix = np.array(list(centroids.values()))
    is_nearest = []
    clusters_by_vector = defaultdict(set)
    for row in assignments:
        vector = unit_vectors[row["chunk_id"]]
        assert row["distance"] == pytest.approx(
            np.linalg.norm(vector - centroids[row["cell"]]), abs=1e-9
        )
        is_nearest.append(
            row["distance"]
            <= np.linalg.norm(centroid_matrix - vector, axis=1).min() + 1e-6
        )
        clusters_by_vector[vector.tobytes()].add(row["cell"])
    assert np.mean(is_nearest) >= 0.98
    assert all(len(clusters) == 1 for clusters in clusters_by_vector.values())


def test_topic_clusters_converge(spark):
    assignments = collect_dicts(search.vector_index_clusters(spark, data_dir("sf0.1")))
    assert_is_stable_grouping(
        assignments, normalize_vectors(read_stored_vectors("sf0.1")[1], 1024)
    )


def test_clustering_handles_duplicates_and_is_partition_invariant(spark, chunks):
    corpus_df = make_chunk_vectors_df(spark, chunks)
    first, second = (
        collect_dicts(
            assign_clusters(
                corpus_df, fit_clusters(corpus_df.repartition(n), width=EMBEDDING_DIM)
            )
        )
        for n in (1, 3)
    )
    assert_is_stable_grouping(first, normalize_vectors(chunks))
    assert [row["cell"] for row in first] == [row["cell"] for row in second]
