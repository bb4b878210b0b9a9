from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from foliolake.llm import decontamination
from foliolake.llm.decontamination import drop_contaminated, find_contamination
from foliolake.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_words,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_tuples


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def brute_force_contamination(texts, items):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in enumerate(map(tokenize, texts)):
        matches = [
            (i, n)
            for n in lengths
            for i in range(len(words) - n + 1)
            if words[i : i + n] in ngram_index
        ]
        ids = {
            str(item_id)
            for i, n in matches
            for item_id in ngram_index[words[i : i + n]]
            if item_id is not None
        }
        yield doc_id, len(words), sorted(
            {i + offset for i, n in matches for offset in range(n)}
        ), sorted(ids)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_contamination_matches_brute_force(
    spark, monkeypatch, set_option, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(1)
    passages = [generate_words(rng, length) for length in [*range(1, 14), 30, 60]] + [
        rng.choices("ab", k=40),
        ["la"] * 25,
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (None, "item without id"),
        (3, "an id again"),
        (20, None),
        (21, "?!"),
    ]
    items += [(22, "ÉCOLE ΟΔΟΣ"), (23, " ".join(passages[14]))]
    texts = [
        *EDGE_CASE_TEXTS,
        "An ITEM, without_id",
        "an id again",
        "école οδος",
        "École ΟΔΟΣ",
        "la " * 9,
        "la " * 500,
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(20)]
    for passage in passages * 12:
        start = rng.choice([0, rng.randrange(len(passage))])
        excerpt = [
            word.upper() + rng.choice(["", ","])
            for word in passage[start : start + rng.randint(8, 14)]
        ]
        texts.append(
            " ".join(
                generate_words(rng, rng.randint(0, 12))
                + excerpt
                + generate_words(rng, rng.randint(0, 12))
            )
        )
    result_df = find_contamination(documents(spark, texts), benchmark(spark, items))
    assert sorted(collect_tuples(result_df)) == list(
        brute_force_contamination(texts, items)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_detects_passage_at_end_of_very_long_text(spark):
    words = generate_words(random.Random(2), 300_000)
    result_df = find_contamination(
        documents(spark, [" ".join(words)]),
        benchmark(spark, [(7, " ".join(words[-12:]))]),
    )
    assert collect_tuples(result_df) == [
        (0, 300_000, list(range(299_988, 300_000)), ["7"])
    ]


def test_handles_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, "leaked answer").union(
            documents(spark, ["clean"])
        ),
        "words",
        "item_id",
    )
    items = with_conflicting_columns(
        benchmark(spark, [(1, "Leaked answer!")]), "doc_id", "fingerprint"
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and collect_tuples(
        clean_df, "doc_id", "words"
    ) == [(0, "other")]
    assert sorted(collect_tuples(find_contamination(docs, items.limit(0)))) == [
        (0, 1, [], []),
        (1, 2, [], []),
        (2, 2, [], []),
    ]
    assert collect_tuples(find_contamination(docs.limit(0), items)) == []
