"""Language identification with support for mixed-language texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, lit, struct

from foliolake.llm.chains import Lattice
from foliolake.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    annotate,
    map_chunks,
    sanitize_text,
)
from foliolake.llm.strings import (
    Strings,
    Words,
    lengths_to_bounds,
    is_wordlike,
    build_struct_lists,
    parent_indices,
    concat_ranges,
    extend_hashes,
    run_bounds,
)

UNDETERMINED = "und"
# Inclusive code point ranges of each script's main Unicode blocks. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2A6DF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_RATIO = 0.05
# Maximum character n-gram length and number of hash buckets per language.
MAX_GRAM, BUCKETS = 4, 2**17
MAX_LANGUAGES = 256

PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, end: bigint>>"


def _script_of(character: str) -> int:
    for script_id, blocks in enumerate(SCRIPT_RANGES.values()):
        if any(first <= ord(character) <= last for first, last in blocks):
            return script_id
    return N_SCRIPTS - 1


def _detect_scripts(vocabulary: Strings) -> np.ndarray:
    """Return the script id of each word's first letter."""
    initials = Strings(
        vocabulary.codes[vocabulary.bounds[:-1]], np.arange(len(vocabulary) + 1)
    )
    return initials.classify(_script_of, np.intp)


def _grams(vocabulary: Strings) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and hash buckets for the character n-grams of each length. Words are zero-padded at both ends."""
    bounds = lengths_to_bounds(vocabulary.lengths + 2)
    padded = np.zeros(bounds[-1], np.uint64)
    padded[concat_ranges(bounds[:-1] + 1, vocabulary.lengths)] = vocabulary.translate(
        str.lower
    ).codes
    word_ids = parent_indices(bounds)
    hashes = np.zeros_like(padded)
    for offset in range(MAX_GRAM):
        next_codes = padded[offset:]
        hashes = extend_hashes(hashes[: len(next_codes)], next_codes)
        in_word = word_ids[: len(next_codes)] == word_ids[offset:]
        yield word_ids[offset:][in_word], (hashes[in_word] % np.uint64(BUCKETS)).astype(
            np.intp
        )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and allowed scripts for each of the ``languages``."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    writes_in: np.ndarray

    def word_scores(self, vocabulary: Strings) -> np.ndarray:
        """Return log likelihoods of shape (languages, words), with -inf where a language does not use the script."""
        scores = np.where(self.writes_in[:, _detect_scripts(vocabulary)], 0.0, -np.inf)
        candidates = np.flatnonzero(np.isfinite(scores).any(axis=1))
        for word_ids, buckets in _grams(vocabulary):
            for language in candidates:
                scores[language] += np.bincount(
                    word_ids, self.gram_scores[language].take(buckets), len(vocabulary)
                )
        # Rescale because each letter was counted in several overlapping n-grams.
        return (scores - scores.max(axis=0)) / MAX_GRAM


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count n-gram buckets and scripts per language in a batch. Script feature ids are offset by ``BUCKETS``."""
    words = Words.split(Strings.of(batch["text"]), is_wordlike)
    token_languages = batch["language"].to_numpy()[parent_indices(words.bounds)]
    features = [
        *_grams(words.vocabulary),
        (np.arange(len(words.vocabulary)), BUCKETS + _detect_scripts(words.vocabulary)),
    ]
    word_ids, feature_ids = (
        np.concatenate(part) for part in zip(*features, strict=True)
    )
    cells = [np.empty(0, np.int64)]
    counts = [np.empty(0)]
    for language in np.unique(batch["language"].to_numpy()):
        word_counts = np.bincount(
            words.ids[token_languages == language], minlength=len(words.vocabulary)
        )
        feature_counts = np.bincount(
            feature_ids, word_counts[word_ids], BUCKETS + N_SCRIPTS
        )
        cells.append(language * len(feature_counts) + np.flatnonzero(feature_counts))
        counts.append(feature_counts[feature_counts > 0])
    return {"cell": np.concatenate(cells), "n": np.concatenate(counts)}


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from n-gram and script counts over the full text of every row with a ``lang`` label.

    Only aggregated counts are collected to the driver. Rows are not deduplicated, and languages with no words are
    omitted. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    languages = sorted(
        row[0] for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    language_id = array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    partial_counts = map_chunks(
        labelled.select(language_id.alias("language"), "text"),
        _count_features,
        "cell int, n double",
        4 * CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(languages), BUCKETS + N_SCRIPTS), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    gram_probs, script_ratios = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[nonempty_rows], [BUCKETS])
    )
    uses_script = script_ratios >= MIN_SCRIPT_RATIO
    # Smooth all languages equally so unseen n-grams do not favour the language with the least training data.
    gram_scores = np.log(gram_probs + 0.01 / BUCKETS)
    return LanguageModel(
        tuple(languages[row] for row in nonempty_rows),
        gram_scores,
        uses_script | ~uses_script.any(axis=0),
    )


def _predict_languages(
    model: LanguageModel, penalty: float, column: pa.Array
) -> Columns:
    texts = Strings.of(column)
    words = Words.split(texts, is_wordlike)
    n_languages = len(model.languages)
    text_ids = parent_indices(words.bounds)
    word_scores = model.word_scores(words.vocabulary)
    states = Lattice(words.bounds).viterbi(
        word_scores.take(words.ids, axis=1),
        (np.eye(n_languages) - 1) * penalty,
        lambda previous: np.maximum(previous, previous.max(axis=0) - penalty),
    )

    letters_per_word = np.bincount(
        parent_indices(words.vocabulary.bounds), words.vocabulary.classify(str.isalpha)
    )[words.ids]
    letters_per_lang = np.bincount(
        text_ids * n_languages + states, letters_per_word, len(texts) * n_languages
    ).reshape(-1, n_languages)
    primary_lang = letters_per_lang.argmax(axis=1)
    n_letters = letters_per_lang.sum(axis=1)
    is_primary = states == primary_lang[text_ids]
    log_likelihoods = np.array(
        [
            np.bincount(text_ids[is_primary], row[words.ids[is_primary]], len(texts))
            for row in word_scores
        ],
        float,
    )
    confidence = np.exp(
        log_likelihoods[primary_lang, np.arange(len(texts))]
        - np.logaddexp.reduce(log_likelihoods, axis=0)
    )

    span_bounds = run_bounds(states, words.bounds)
    has_letters = n_letters[text_ids[span_bounds[:-1]]] > 0
    first_words = span_bounds[:-1][has_letters]
    last_words = span_bounds[1:][has_letters] - 1
    labels = pa.array([*model.languages, UNDETERMINED])
    spans = {
        "lang": labels.take(states[first_words]),
        "start": words.starts[first_words],
        "end": words.ends[last_words],
    }
    return {
        "lang_pred": labels.take(np.where(n_letters > 0, primary_lang, n_languages)),
        "score": confidence * letters_per_lang.max(axis=1) / np.maximum(n_letters, 1),
        "lang_spans": build_struct_lists(
            np.searchsorted(first_words, words.bounds), **spans
        ),
    }


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Add ``lang_spans``, the primary language ``lang_pred`` and a ``score``, computed over the full ``text``.

    Each word is scored by its character n-grams against the languages that use its script. Viterbi decoding finds
    the best label sequence, with a cost of ``switch_penalty`` nats per language switch. The primary language is the
    one with the most letters, with ties broken by name. The score, from 0 to 1, is its fraction of the letters times
    its probability on those words. Spans use code point offsets with an exclusive end.

    Texts that are null or have no letters get ``und``, a score of 0 and no spans, as do all texts if the model has
    no languages. All rows and columns are preserved, except that existing columns with output names are overwritten.
    """
    if not model.languages:
        default_prediction = struct(lit(UNDETERMINED), lit(0.0), array()).cast(
            f"struct<{PREDICTION_SCHEMA}>"
        )
        return docs.withColumns(
            {
                name: default_prediction[name]
                for name in ("lang_pred", "score", "lang_spans")
            }
        )
    chunk_bytes = 16 * CHUNK_BYTES // max(len(model.languages), 8)
    return annotate(
        docs,
        partial(_predict_languages, model, switch_penalty),
        PREDICTION_SCHEMA,
        chunk_bytes,
    )
