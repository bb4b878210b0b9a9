from __future__ import annotations

import random

import pytest

from foliolake.llm.queries import toxicity_scores
from foliolake.llm.toxicity import score_toxicity, train_toxicity_model
from foliolake.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_words,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import data_dir, read_input_rows, collect_tuples

# Synthetic insults used as test data.
SUFFIXES = "ish ling er o y ard ful dom ous ant ile ton wit kin".split()
INSULTS = ["grimplenox"] * 5 + [f"snarf{suffix}" for suffix in SUFFIXES]


def extract_toxic_substrings(row):
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        generate_words(rng, 30)
        + rng.choices(INSULTS, k=2 * (i % 8 == 0))
        + generate_words(rng, 30)
        for i in range(400)
    ]
    duplicates = [
        [
            "an",
            "innocent",
            "bystander",
            *generate_words(rng, 9),
            "snarfish",
            *generate_words(rng, 9),
        ]
    ] * 30
    labels = [
        (doc_id, int(any(word in INSULTS for word in words)))
        for doc_id, words in enumerate(texts + duplicates)
    ]
    edge_case_labels = [(None, 1), (3, None), (0, 0), (430, 0), (999, 1)]
    docs = documents(spark, [*map(" ".join, texts + duplicates), None])
    labels_df = create_local_df(
        spark, labels + edge_case_labels, "doc_id long, toxic int"
    )
    return train_toxicity_model(with_conflicting_columns(docs, "toxic"), labels_df)


def test_precision_and_recall_on_held_out_documents(spark):
    results = collect_by_key(toxicity_scores(spark, data_dir("sf0.1")))
    labels = [
        row
        for row in read_input_rows(data_dir("sf0.1"), "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    label_prediction_pairs = [
        (row["toxic"], results[row["doc_id"]]["predicted"]) for row in labels
    ]
    true_positives = label_prediction_pairs.count((1, 1))
    assert true_positives >= 0.95 * (
        true_positives + label_prediction_pairs.count((0, 1))
    ) and true_positives >= 0.85 * (
        true_positives + label_prediction_pairs.count((1, 0))
    )


def test_toxic_spans_match_insult_offsets(spark, model):
    filler = " ".join(generate_words(random.Random(2), 60_000))
    toxic_texts = [
        "😀 bako GRIMPLENOX, snarfish! rimu",
        "bako snarfette rimu",
        f"{filler} snarfer",
    ]
    clean_texts = [filler, "innocent bystander", *EDGE_CASE_TEXTS]
    results = collect_by_key(
        score_toxicity(documents(spark, [*toxic_texts, *clean_texts]), model)
    )
    assert [extract_toxic_substrings(results[doc_id]) for doc_id in range(3)] == [
        ["GRIMPLENOX, snarfish"],
        ["snarfette"],
        ["snarfer"],
    ]
    assert results[0]["score"] > 0.9 and results[2]["score"] > 0.5
    assert all(
        0 <= row["score"] < 0.2 and not row["toxic_spans"]
        for doc_id, row in results.items()
        if doc_id > 2
    )


def test_learns_shared_stem_of_rare_insults_from_three_documents(spark):
    rng = random.Random(4)
    rare_variants = [
        [f"snarf{suffix}" for suffix in SUFFIXES[offset::3]] for offset in range(3)
    ]
    insults_by_doc = [*rare_variants, *[["grimplenox"]] * 37, *[[]] * 260]
    texts = [
        [
            *generate_words(rng, 30),
            *(word for insult in insults for word in (insult, *generate_words(rng, 9))),
        ]
        for insults in insults_by_doc
    ]
    labels = [
        (doc_id, int(bool(insults))) for doc_id, insults in enumerate(insults_by_doc)
    ]
    labels_df = create_local_df(spark, labels, "doc_id long, toxic int")
    model = train_toxicity_model(documents(spark, map(" ".join, texts)), labels_df)
    results = collect_by_key(
        score_toxicity(
            documents(
                spark, ["bako snarfette rimu", " ".join(generate_words(rng, 2000))]
            ),
            model,
        )
    )
    assert (
        extract_toxic_substrings(results[0]),
        extract_toxic_substrings(results[1]),
    ) == (["snarfette"], [])
    assert results[0]["score"] > 0.5 > results[1]["score"]


def test_trains_from_token_labels_only(spark):
    rng = random.Random(3)
    rows = [
        (
            [*generate_words(rng, 2), "blorp", *generate_words(rng, 1)],
            [False, False, True, False],
        )
        for _ in range(40)
    ]
    rows += [(None, None), (["a"], []), ([None], [True]), (["a"], [None])]
    passages_df = create_local_df(
        spark, rows, "words array<string>, toxic array<boolean>"
    )
    docs = documents(spark, ["bako blorp rimu"])
    model = train_toxicity_model(
        docs, create_local_df(spark, [], "doc_id long, toxic int"), passages_df
    )
    row = collect_by_key(score_toxicity(docs, model))[0]
    assert extract_toxic_substrings(row) == ["blorp"] and row["score"] > 0.5


def test_handles_duplicate_rows_conflicting_columns_and_empty_labels(spark, model):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, "snarfish grimplenox"), "score"
    )
    assert (
        sorted(
            score > 0.5
            for (score,) in collect_tuples(score_toxicity(docs, model), "score")
        )
        == [False] * 2 + [True] * 4
    )
    untrained_model = train_toxicity_model(
        docs.limit(0), create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(docs, untrained_model).filter("score < 0.1").count() == 6
    assert collect_tuples(score_toxicity(docs.limit(0), model)) == []
