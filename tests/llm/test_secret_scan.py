"""All credentials in these tests are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from foliolake.llm.secret_scan import (
    find_candidates,
    learn_dictionary,
    score_findings,
    secrets_by_document,
    train_secret_filter,
)
from foliolake.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_words,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import collect_dicts, get_physical_plan, collect_tuples


def make_labelled_files(spark, seed):
    """Build labelled files with one candidate each. Each negative differs from a secret in only one feature group."""
    rng = random.Random(seed)
    rows = []
    for _ in range(80):
        key = rng.randbytes(16).hex()
        words = "".join(generate_words(rng, 9))[:32]
        letters = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=32))
        examples = [
            (f'token = "{key}"', "app/settings.py", True),
            (f'token = "{letters}"', "app/settings.py", True),
            (f'checksum = "{key}"', "app/settings.py", False),
            (f'token = "{key}"', "tests/fixture.py", False),
            (f'token = "{words}"', "app/settings.py", False),
            (f'token = "{"x" * 32}"', "app/settings.py", False),
        ]
        rows += [
            (f"{' '.join(generate_words(rng, 40))}\n{line}", path, is_secret)
            for line, path, is_secret in examples
        ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_df(
        spark,
        rows_with_ids,
        "doc_id bigint, text string, source string, is_secret boolean",
    )


@pytest.fixture(scope="module")
def findings(spark):
    files_df = make_labelled_files(spark, 1)
    incomplete_df = create_local_df(spark, [(None,), (False,)], "is_secret boolean")
    return (
        find_candidates(files_df)
        .join(files_df, "doc_id")
        .unionByName(incomplete_df, allowMissingColumns=True)
    )


@pytest.fixture(scope="module")
def model(spark, findings):
    return train_secret_filter(
        findings, learn_dictionary(make_labelled_files(spark, 1))
    )


def test_removes_false_positives_on_held_out_data(spark, model):
    files_df = make_labelled_files(spark, 2)
    scanned_df = secrets_by_document(
        files_df, score_findings(find_candidates(files_df), model)
    )
    results = collect_by_key(scanned_df)
    is_correct = [
        bool(results[file["doc_id"]]["secrets"]) == file["is_secret"]
        for file in collect_dicts(files_df)
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and all(
        row["n_candidates"] == 1 for row in results.values()
    )
    assert not re.search("Python|Pandas|Arrow|UDF", get_physical_plan(scanned_df))


def test_offsets_match_candidate_text(spark):
    values = ["hunter2!pass", "AKIA" + "X7" * 8, "s3cr3tvalue", "Zm9v" * 6 + "=="]
    text = "😀\0 " * 200_000 + 'password: "{}", id {}.\nKEY={}&short=1 {} end'.format(
        *values
    )
    candidates = sorted(
        collect_tuples(
            find_candidates(documents(spark, [text, *EDGE_CASE_TEXTS]), None),
            "start",
            "end",
            "candidate",
        )
    )
    assert (
        [text[start:end] for start, end, _ in candidates]
        == [candidate for _, _, candidate in candidates]
        == values
    )


def test_context_includes_adjacent_candidates(spark):
    text = (
        f'first\naws_secret_access_key = "{"0a" * 20}" {"checksum_" * 3}\n'
        + "=abcdefgh" * 12
    )
    candidates = collect_dicts(find_candidates(documents(spark, [text]), None))
    assert len(candidates) == 15
    for row in candidates:
        assert row["before"] == text[: row["start"]][-32:].split("\n")[-1]
        assert row["after"] == text[row["end"] :][:32].split("\n")[0]


def test_finds_short_unquoted_and_long_quoted_candidates(spark):
    cases = [
        ("password: {}", "hunter2!pass"),
        ("password = {} # old", "s3cr3tvalue"),
        ("Authorization: Bearer {}", "a1B2c3D4e5"),
        ("the key is {}, they say", "a1B2#c3D4e5"),
        ('secret = "{}"', "a1B2c3!" * 1000),
        ("url: https:{}@host.example", "//ghp_" + "a1B2" * 9),
    ]
    candidates_df = find_candidates(
        documents(spark, [template.format(value) for template, value in cases]), None
    )
    assert sorted(collect_tuples(candidates_df, "doc_id", "candidate")) == list(
        enumerate(value for _, value in cases)
    )


def test_handles_duplicate_ids_conflicting_columns_and_empty_input(
    spark, findings, model
):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, f'token = "{"x" * 32}"'),
        "source",
        "score",
        "candidate",
    )
    candidates_df = with_conflicting_columns(
        find_candidates(docs), "score", "features", "length"
    )
    assert sorted(
        collect_tuples(secrets_by_document(docs, score_findings(candidates_df, model)))
    ) == [(1, 1, []), (2, 1, [])]
    assert (
        collect_tuples(
            secrets_by_document(
                docs.limit(0), score_findings(find_candidates(docs.limit(0)), model)
            )
        )
        == []
    )
    untrained_model = train_secret_filter(
        findings.limit(0), learn_dictionary(docs.limit(0))
    )
    assert collect_tuples(score_findings(candidates_df, untrained_model), "score") == [
        (1.0,),
        (1.0,),
    ]
