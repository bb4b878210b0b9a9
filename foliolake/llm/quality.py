"""Heuristic quality filters based on duplicate n-grams, duplicate lines, and symbol and uppercase ratios."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    map_from_entries,
    size,
    struct,
    when,
)

from foliolake.llm.corpus import Columns, annotate
from foliolake.llm.strings import (
    Strings,
    Words,
    is_visible,
    build_struct_lists,
    parent_indices,
    extend_hashes,
    mix64,
    segment_sums,
)

# Characters that are common in markup and menus, and rare in prose.
SYMBOLS = "#*$%&|<>"

METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_capitals bigint, n_dup_lines bigint,
    dup_line_chars bigint, n_repeat_words bigint, dup_ngram_chars array<struct<n: int, chars: bigint>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Each ``*_share`` is a fraction of the document's non-whitespace characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # Keyed by n-gram length. Short n-grams recur in any long text, so their thresholds are higher.
    max_ngram_share: Mapping[int, float] = field(
        default_factory=lambda: {
            2: 0.9,
            3: 0.7,
            4: 0.55,
            5: 0.45,
            6: 0.4,
            8: 0.35,
            10: 0.33,
        }
    )
    max_dup_line_share: float = 0.25
    max_symbols_per_word: float = 0.2
    max_capital_share: float = 0.4


def _is_duplicated(hashes: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def repeated_ngram_coverage(
    words: Words, ngram_lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, mask)`` for each length, marking words covered by an n-gram that repeats within the same text.

    Hashes are seeded with the text index and extended one word at a time. Only a repeated n-gram can be the
    prefix of a longer repeated one, so unique n-grams are pruned at each requested length.
    """
    text_indices = parent_indices(words.bounds)
    text_ends = words.bounds[1:][text_indices]
    starts = np.arange(len(text_indices))
    hashes = mix64(text_indices)
    for n in range(1, max(ngram_lengths) + 1):
        in_bounds = starts + n <= text_ends[starts]
        starts = starts[in_bounds]
        hashes = extend_hashes(hashes[in_bounds], words.ids[starts + n - 1])
        if n in ngram_lengths:
            is_repeated = _is_duplicated(hashes)
            starts = starts[is_repeated]
            hashes = hashes[is_repeated]
            is_covered = np.zeros(len(text_indices), bool)
            for offset in range(n):
                is_covered[starts + offset] = True
            yield n, is_covered


def _count_duplicate_lines(texts: Strings) -> Columns:
    """Count the non-blank lines that repeat an earlier line in each text, and their non-whitespace characters."""
    lines = Words.split(texts, "\n".__ne__)
    line_chars = segment_sums(
        lines.vocabulary.classify(is_visible), lines.vocabulary.bounds
    )[lines.ids]
    _, first_indices = np.unique(
        parent_indices(lines.bounds) * len(lines.vocabulary) + lines.ids,
        return_index=True,
    )
    line_chars[first_indices] = 0
    return {
        "n_dup_lines": segment_sums(line_chars > 0, lines.bounds),
        "dup_line_chars": segment_sums(line_chars, lines.bounds),
    }


def _compute_metrics(rules: QualityRules, column: pa.Array) -> Columns:
    texts = Strings.of(column)
    words = Words.split(texts, is_visible)
    vocabulary = words.vocabulary
    word_lengths = words.lengths

    def count_per_text(char_mask: np.ndarray) -> np.ndarray:
        return segment_sums(
            segment_sums(char_mask, vocabulary.bounds)[words.ids], words.bounds
        )

    coverage = dict(
        repeated_ngram_coverage(words, {rules.repeat_window, *rules.max_ngram_share})
    )
    covered_chars = np.column_stack(
        [segment_sums(word_lengths * mask, words.bounds) for mask in coverage.values()]
    )
    list_bounds = np.arange(len(texts) + 1) * len(coverage)
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(word_lengths, words.bounds),
        "n_symbols": count_per_text(vocabulary.classify(SYMBOLS.__contains__)),
        "n_capitals": count_per_text(vocabulary.classify(str.isupper)),
        "n_repeat_words": segment_sums(coverage[rules.repeat_window], words.bounds),
        "dup_ngram_chars": build_struct_lists(
            list_bounds,
            n=np.tile(list(coverage), len(texts)),
            chars=covered_chars.ravel(),
        ),
        **_count_duplicate_lines(texts),
    }


def evaluate_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Add quality metrics and rule results for each full ``text``, without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``: basic counts.
    - ``n_dup_lines``, ``dup_line_chars``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated ``repeat_window``-gram, including its first occurrence.
    - ``dup_ngram_chars``: map from n-gram length to the number of word characters covered by repeated n-grams.
    - ``base_failed``: whether the text has too few words or too many words in repeated n-grams.
    - ``failed_rules``: the names of all failed rules; ``kept`` is true if there are none.

    All rows are retained, including duplicates and rows without an id. Null or empty text has zero counts and
    fails as too short. Other columns pass through unless an output column of the same name overwrites them.
    """
    rules = rules or QualityRules()
    n_words = col("n_words")
    word_chars = col("word_chars")
    violations = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        **{
            f"repeated_{n}_grams": col("dup_ngram_chars")[n] > max_share * word_chars
            for n, max_share in rules.max_ngram_share.items()
        },
        "repeated_lines": col("dup_line_chars") > rules.max_dup_line_share * word_chars,
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
        "capitals": col("n_capitals") > rules.max_capital_share * word_chars,
    }
    failed_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in violations.items()))
    )
    result_columns = {
        "base_failed": violations["too_short"] | violations["repeated_words"],
        "failed_rules": failed_rules,
        "kept": size(failed_rules) == 0,
    }
    metrics_df = annotate(docs, partial(_compute_metrics, rules), METRICS_SCHEMA)
    return metrics_df.withColumn(
        "dup_ngram_chars", map_from_entries("dup_ngram_chars")
    ).withColumns(result_columns)


def drop_low_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with only their original columns."""
    evaluated_df = evaluate_quality(
        docs.select("text", struct("*").alias("row")), rules
    )
    return evaluated_df.filter("kept").select("row.*")
