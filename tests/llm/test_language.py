from __future__ import annotations

import random
import zlib

import pytest

from foliolake.llm.language import identify_languages, train_language_model
from foliolake.llm.queries import document_languages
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

SYLLABLES = {
    "aa": "ba ko ri mu te",
    "bb": "sch ung ei ßt ör",
    "cc": "при вет мир до ма",
}


def generate_text(lang, n_words, seed=0):
    return " ".join(generate_words(random.Random(seed), n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((lang, generate_text(lang, 500, 1)) for lang in SYLLABLES),
        (None, "unlabelled"),
        ("dd", None),
        ("ee", "42"),
    ]
    return train_language_model(
        create_local_df(spark, rows * 2, "lang string, text string")
    )


def test_predicts_language_of_held_out_documents(spark):
    predictions = collect_by_key(document_languages(spark, data_dir("sf0.01")))
    docs = [
        doc
        for doc in read_input_rows(data_dir("sf0.01"), "documents")
        if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1
    ]
    assert {doc["doc_id"] for doc in docs} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in docs
    ) >= 0.98 * len(docs)


def test_creates_language_spans_for_passages_but_not_loanwords(spark, model):
    first = f"{generate_text('aa', 30)} ei {generate_text('aa', 30)}"
    second = generate_text("bb", 12)
    third = generate_text("cc", 1)
    text = f"{first} {second} {third}"
    row = collect_by_key(identify_languages(documents(spark, [text]), model))[0]
    spans = [
        (span["lang"], text[span["start"] : span["end"]]) for span in row["lang_spans"]
    ]
    assert spans == [("aa", first), ("bb", second), ("cc", third)]
    assert row["lang_pred"] == "aa" and 0.6 < row["score"] < 0.9


def test_handles_edge_case_and_long_texts(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "́",
        "ภาษา",
        f"{generate_text('aa', 20_000)} {generate_text('bb', 40_000)}",
    ]
    predictions = collect_by_key(identify_languages(documents(spark, texts), model))
    assert (
        model.languages == tuple(SYLLABLES)
        and predictions[len(texts) - 1]["lang_pred"] == "bb"
    )
    for doc_id, text in enumerate(texts):
        row = predictions[doc_id]
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, model):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, generate_text("cc", 5)), "score", "lang"
    )
    predictions = collect_tuples(
        identify_languages(docs, model), "lang_pred", "score", "lang"
    )
    assert sorted(predictions) == [("cc", 1, "other")] * 4 + [("und", 0, "other")] * 2
    assert collect_tuples(identify_languages(docs.limit(0), model)) == []
    assert (
        collect_tuples(
            identify_languages(docs, train_language_model(docs.limit(0))),
            "lang_pred",
            "score",
        )
        == [("und", 0)] * 6
    )
