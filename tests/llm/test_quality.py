from __future__ import annotations

import random
import re
from collections import Counter

from foliolake.llm.corpus import read_corpus
from foliolake.llm.quality import QualityRules, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_words,
    split_on_whitespace,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_dicts, collect_tuples


def find_duplicate_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def brute_force_quality_metrics(text):
    words = split_on_whitespace(text)
    line_counts = Counter(
        line for line in (text or "").split("\n") if split_on_whitespace(line)
    )
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (count - 1) * len("".join(split_on_whitespace(line)))
            for line, count in line_counts.items()
        ),
        "n_repeat_words": len(find_duplicate_ngram_positions(words, 8)),
        "dup_ngram_chars": [
            (n, sum(len(words[i]) for i in find_duplicate_ngram_positions(words, n)))
            for n in QualityRules().max_ngram_share
        ],
    }


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "bé ", "a\n", "# ", "\n"], k=rng.randint(1, 400)))
        for _ in range(150)
    ]
    long_text = " ".join(generate_words(rng, 150_000) * 2)
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, long_text, repetitive_texts[0]]
    results = collect_by_key(evaluate_quality(documents(spark, texts)).drop("text"))
    for doc_id, text in enumerate(texts):
        expected = brute_force_quality_metrics(text)
        assert {name: results[doc_id][name] for name in expected} == expected


def test_low_quality_documents_fail_expected_rules(spark):
    words = generate_words(random.Random(2), 120)
    texts_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_words": " ".join(words + words[:30]),
        "repeated_2_grams": " ".join(word for word in words for _ in range(3)),
        "repeated_lines": "\n".join(
            f"{word}\nsubscribe-to-our-newsletter" for word in words
        ),
        "symbols": " | ".join(words),
        "capitals": " ".join(words).upper(),
    }
    results = collect_by_key(
        evaluate_quality(
            documents(spark, [*texts_by_rule.values(), " ".join(words[:20]), None])
        )
    )
    for doc_id, rule in enumerate(texts_by_rule):
        assert rule in results[doc_id]["failed_rules"] and not results[doc_id]["kept"]
        assert results[doc_id]["base_failed"] == (doc_id < 2)
    assert results[6]["kept"] and results[7]["failed_rules"] == ["too_short"]


def test_quality_filter_agrees_with_labels(spark):
    corpus_dir = data_dir("sf0.1")
    evaluated_df = evaluate_quality(read_corpus(spark, corpus_dir)).join(
        read_corpus(spark, corpus_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_tuples(evaluated_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_preserves_all_rows_and_unrelated_columns(spark):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, "some text"), "kept", "N_WORDS"
    )
    rows = collect_dicts(evaluate_quality(docs))
    assert Counter(row["n_words"] for row in rows) == {2: 4, 0: 2}
    assert all(row["kept"] is False and row["odd.name"] == "other" for row in rows)
    assert evaluate_quality(docs.limit(0)).count() == 0
