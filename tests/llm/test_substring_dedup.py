from __future__ import annotations

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from foliolake.llm import substring_dedup
from foliolake.llm.queries import repeated_passages
from foliolake.llm.substring_dedup import remove_duplicate_substrings
from foliolake.llm.suffix_arrays import longest_previous_factors, previous_smaller
from foliolake.runtime import get_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_words,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def brute_force_dedup(texts, min_length, keep_first):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_length] for i in range(len(data) - min_length + 1)]
        for data in encoded_texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    seen = set()
    for doc_id, data in enumerate(encoded_texts):
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows[doc_id]):
            if window in seen or (not keep_first and window_counts[window] > 1):
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def generate_repetitive_corpus(length):
    rng = random.Random(length)
    base_words = generate_words(rng, length)
    passage = " ".join(generate_words(rng, length))
    texts = [
        " ".join(apply_random_edits(rng, base_words, rng.randint(0, 8)))
        for _ in range(20)
    ]
    for size in [length - 1, length, length + 1, 2 * length] * 8:
        start = rng.choice([0, 0, rng.randrange(length)])
        texts.append(
            "é".join(
                [
                    *generate_words(rng, rng.randint(0, 9)),
                    passage[start : start + size],
                    *generate_words(rng, 3),
                ]
            )
        )
    single_doc_passage = " ".join(generate_words(rng, length))
    texts += [
        "z" * length,
        "y" * (length + 1),
        "x" * 5 * length,
        "ab" * length,
        "qrs" * (length // 3 + 2),
        single_doc_passage * 2,
    ]
    texts += ["".join(rng.choices(["00000001", "01"], k=length)) for _ in range(5)]
    cross_boundary_text = "".join(generate_words(rng, length))[:length]
    return [
        *texts,
        cross_boundary_text[:9],
        cross_boundary_text[9:],
        cross_boundary_text,
        *EDGE_CASE_TEXTS,
        *texts[:3],
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "most_pieces"),
    [(400, False, 2048), (40, True, 2048), (40, False, 2), (33, True, 2)],
)
def test_dedup_matches_brute_force(spark, monkeypatch, length, keep_first, most_pieces):
    monkeypatch.setattr(substring_dedup, "MAX_PIECES_PER_ANCHOR", most_pieces)
    texts = generate_repetitive_corpus(length)
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), length, keep_first
    )
    assert sorted(collect_tuples(deduped_df)) == list(
        brute_force_dedup(texts, length, keep_first)
    )


def test_checkpoint_file_count_does_not_grow_with_shuffle_partitions(
    spark, monkeypatch, set_option
):
    parallelism = spark.sparkContext.defaultParallelism
    set_option("spark.sql.shuffle.partitions", 5 * parallelism)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(substring_dedup, "MAX_PIECES_PER_ANCHOR", 2)
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    texts = generate_repetitive_corpus(40)
    existing_dirs = set(checkpoint_dir.iterdir())
    deduped_df = remove_duplicate_substrings(
        documents(spark, texts), 40, keep_first=False
    )
    assert sorted(collect_tuples(deduped_df)) == list(
        brute_force_dedup(texts, 40, keep_first=False)
    )
    assert (
        0
        < max(
            len(list(table_dir.glob("*.parquet")))
            for table_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        )
        <= parallelism
    )


def test_handles_long_texts_duplicate_ids_conflicting_columns_and_empty_input(spark):
    text = " ".join(generate_words(random.Random(1), 300_000))
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, text), "start", "kept"
    )
    full_text_spans = [{"start": 0, "end": len(text)}]
    assert sorted(collect_tuples(remove_duplicate_substrings(docs))) == [
        (1, len(text), [], text.encode()),
        (2, len(text), full_text_spans, b""),
    ]
    assert collect_tuples(remove_duplicate_substrings(docs.limit(0))) == []


@pytest.mark.parametrize("depth", [1, 5, 8, 21])
def test_longest_previous_factors_match_brute_force(depth):
    data = np.random.default_rng(depth).choice(np.array([0, 0, 0, 255], np.uint8), 300)
    starts = np.arange(len(data) - depth + 1)
    suffixes = [data[start : start + depth].tobytes() for start in starts]
    lengths, sources = longest_previous_factors(data, starts, depth)
    for start, suffix in enumerate(suffixes):
        prefix_lengths = [
            len(os.path.commonprefix([suffix, previous_suffix]))
            for previous_suffix in suffixes[:start]
        ]
        assert lengths[start] == max(prefix_lengths, default=0)
        assert not lengths[start] or prefix_lengths[sources[start]] == lengths[start]


@pytest.mark.parametrize(
    "values", [[], [0], [*range(1, 64), 0], [*range(1, 65), 0], [3, 1, 4, 0, 5, 2]]
)
def test_previous_smaller_values(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller(np.array(values, np.int64)).tolist() == expected


def test_query_applies_min_length_in_bytes_and_reports_input_size(spark, tmp_path):
    # Two synthetic 80-word passages that differ in length by one byte, each appearing in two documents.
    short_passage, long_passage = (
        " ".join(f"{letter}{i:03}" for i in range(80)) for letter in "ab"
    )
    texts = [
        f"({short_passage})",
        f"[{short_passage}]",
        f"({long_passage}.)",
        f"[{long_passage}.]",
        "nothing repeats here",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_tuples(
        repeated_passages(spark, str(tmp_path)),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
    )
    assert sorted(actual) == [
        (0, 401, 0, 0),
        (1, 401, 0, 0),
        (2, 402, 400, 1),
        (3, 402, 400, 1),
        (4, 20, 0, 0),
    ]
