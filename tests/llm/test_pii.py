"""All PII in these tests is synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from foliolake.llm import pii
from foliolake.llm.crf import Crf
from foliolake.llm.pii import SPAN_TYPE, find_pii, redact_pii, train_pii_tagger
from foliolake.llm.pii_examples import synthetic_examples
from foliolake.llm.pii_patterns import pattern_spans
from foliolake.llm.queries import personal_data
from foliolake.llm.strings import Strings, Words, is_visible
from foliolake.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import data_dir, read_input_rows, collect_tuples


def find_pii_with_regex(text):
    def is_luhn_valid(digits):
        return (
            sum(
                int(c)
                for i, d in enumerate(reversed(digits))
                for c in str(int(d) * (1 + i % 2))
            )
            % 10
            == 0
        )

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_pii_tagger(synthetic_examples(spark))


def test_pattern_spans_match_regex_reference():
    rng = random.Random(1)
    for fragments in (
        "a@._- é",
        ["1", "25", "0", "300", ".", "."],
        [*"+ -(.", "12", "345", "6789"],
    ):
        for _ in range(4000):
            text = "".join(rng.choices(fragments, k=30))
            assert list(pattern_spans(text)) == find_pii_with_regex(text), text


def test_adversarial_input_is_scanned_in_linear_time():
    for text in (
        "a" * 10**6,
        "1" * 10**6,
        "a@" * 10**5,
        "@a.b" * 10**5,
        "+1" * 10**5,
        "1.2.3." + "7" * 10**4,
    ):
        assert all(kind == "email" for _, _, kind in pattern_spans(text))


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    expected_redactions = {
        "😀 Call (415) 555-0134, or mail jo [at] mailhost [dot] com now.": "😀 Call [PHONE], or mail [EMAIL] now.",
        "We met Dr. Ada Quill at 12 Juniper Street last week.": "We met [NAME] at [ADDRESS] last week.",
        "His number is 078-05-1120.": "His number is [NATIONAL_ID].",
        "From <jo@mail.example> via 10.0.0.1 paid 4111 1111 1111 1111!": "From <[EMAIL]> via [IP] paid [CARD]!",
    }
    clean_texts = [
        "On 2024-05-17 the New Harbour Board paid $1,250.00 for 300 Steel Pipes, see Version 2.0.",
        *EDGE_CASE_TEXTS,
    ]
    clean_texts += [
        "a stop without a space.like this one",
        "spam.word " * 40,
        "Sich " * 40,
        "at " * 40,
    ]
    results = collect_by_key(
        redact_pii(documents(spark, [*expected_redactions, *clean_texts]), tagger)
    )
    assert [results[doc_id]["text"] for doc_id in sorted(results)] == [
        *expected_redactions.values(),
        *(text or "" for text in clean_texts),
    ]


def test_unknown_words_with_same_shape_are_scored_once(tagger, monkeypatch):
    vocabulary_sizes, original_scores = [], Crf.scores

    def spy_scores(crf, vocabulary, ids, bounds):
        vocabulary_sizes.append(len(vocabulary))
        return original_scores(crf, vocabulary, ids, bounds)

    monkeypatch.setattr(Crf, "scores", spy_scores)
    text = " ".join(
        "".join(random.Random(seed).choices("qxzj", k=12)) for seed in range(500)
    )
    assert pii._find_pii_spans(tagger, pa.array([text]))["pii_spans"] == [[]]
    assert vocabulary_sizes == [1]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_vocabulary_compression_preserves_word_scores(tagger, kind):
    rng = random.Random(2)
    fragments = [
        *"aZ7²éİ😀(.]@-\0\x1c\x85\xa0\u2003 \t\n\x0b\x0c\r",
        " Dr. ",
        " Street",
        " [at] ",
        " 415-555-0134 ",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)
    ]
    for texts in (
        [],
        [""],
        [" \n", ""],
        [text or "" for text in EDGE_CASE_TEXTS] * 2,
        fuzzed_texts,
    ):
        words = Words.split(Strings.of(texts), is_visible)
        ids, vocabulary, bounds = pii._dictionary_encode_words(pa.array(texts, kind))
        compressed_ids, compressed_vocabulary = pii._compress_vocabulary(
            tagger.crf, vocabulary
        )
        expected = tagger.crf.scores(words.vocabulary, words.ids, words.bounds)
        assert np.array_equal(bounds, words.bounds)
        assert np.array_equal(
            tagger.crf.scores(compressed_vocabulary, compressed_ids[ids], bounds),
            expected,
        )


def train_test_tagger(spark, kind, *values):
    examples = [
        (f"write to {value} today", [{"start": 9, "end": 9 + len(value), "kind": kind}])
        for value in values
    ]
    return train_pii_tagger(
        create_local_df(spark, examples * 20, f"text string, spans {SPAN_TYPE}")
    )


def test_redacts_span_longer_than_any_training_example(spark):
    tagger = train_test_tagger(
        spark, "name", "Dr. Ada Quill", "Dr. Bo Ren Tal", "Dr. Cy Mo Lin Dor"
    )
    docs = documents(spark, ["write to Dr. Ada Bo Cy Mo Ren Lin Tal Dor Quill today"])
    assert tagger.max_span_words < 10
    assert collect_tuples(redact_pii(docs, tagger), "text") == [
        ("write to [NAME] today",)
    ]


def test_redacts_rest_of_tagged_span_around_pattern_match(spark):
    tagger = train_test_tagger(spark, "address", "Flat 4 10.0.0.1 Juniper Street")
    docs = documents(spark, ["write to Flat 4 10.0.0.1 Juniper Street today"])
    assert collect_tuples(redact_pii(docs, tagger), "text") == [
        ("write to [ADDRESS] [IP] [ADDRESS] today",)
    ]


def test_corpus_scan_reports_pattern_spans_without_flagging_clean_documents(spark):
    results = collect_by_key(personal_data(spark, data_dir("sf0.01")))
    for doc in read_input_rows(data_dir("sf0.01"), "documents"):
        row, expected = results[doc["doc_id"]], find_pii_with_regex(doc["text"])
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            expected
        )
        assert {f"{kind}:{start}:{end}" for start, end, kind in expected} <= set(
            row["spans"].split(",")
        )
        assert re.search("[0-9]", doc["text"]) or not row["spans"]


def test_handles_long_texts_duplicate_rows_conflicting_columns_and_empty_input(
    spark, tagger
):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(
            spark, "word " * 50_000 + "415-555-0134 or jo@mail.example"
        ),
        "pii_spans",
    )
    kinds = [
        [span["kind"] for span in spans]
        for (spans,) in collect_tuples(find_pii(docs, tagger), "pii_spans")
    ]
    assert sorted(kinds) == [[]] * 2 + [["phone", "email"]] * 4
    assert collect_tuples(find_pii(docs.limit(0), tagger)) == []
    untrained_tagger = train_pii_tagger(synthetic_examples(spark).limit(0))
    assert collect_tuples(
        redact_pii(documents(spark, ["Dr. Jo, jo@mail.example"]), untrained_tagger)
    ) == [(0, "Dr. Jo, [EMAIL]")]
