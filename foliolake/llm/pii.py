"""PII detection and redaction, using patterns for unambiguous cases and a conditional random field for the rest."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foliolake.llm.chains import Lattice
from foliolake.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    annotate,
    bounded_sample,
    sanitize_text,
)
from foliolake.llm.crf import Crf, Sentence
from foliolake.llm.pii_patterns import PATTERN_KINDS, Span, pattern_spans
from foliolake.llm.strings import (
    Strings,
    Words,
    lengths_to_bounds,
    get_byte_buffers,
    is_visible,
    parent_indices,
    concat_ranges,
    run_bounds,
    mix64,
    segment_sums,
)
from foliolake.runtime import materialize

SPAN_TYPE = "array<struct<start: bigint, end: bigint, kind: string>>"
# Leading and trailing punctuation that is not part of the word itself.
OPENING, CLOSING = "\"'<[{", "\"'>]}.,;:!?"
# Number of context words the tagger uses on each side of a word.
CONTEXT_RADIUS = 2


class PiiTagger(NamedTuple):
    """BIO tagger. State 0 is outside any span; for ``kinds[n]``, ``2n + 1`` begins one and ``2n + 2`` continues it."""

    kinds: tuple[str, ...]
    crf: Crf
    # Longer spans that consist of a single repeated word are discarded as false positives.
    max_span_words: int


def _shape_of(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character


def _is_core_character(character: str) -> bool:
    return character not in f"(){OPENING}{CLOSING}"


def _spelling_features(vocabulary: Strings) -> np.ndarray:
    """Hash each word's normalized spelling.

    This is the last feature of ``_extract_features`` and the only one not determined by word shape.
    """
    spelling = vocabulary.translate(
        lambda character: "9" if character.isdigit() else character.lower()
    )
    return mix64(
        spelling.keep(vocabulary.classify(_is_core_character)).hashes() + np.uint64(3)
    )


def _extract_features(vocabulary: Strings) -> np.ndarray:
    """Return hashed features for each word: three word shapes and the normalized spelling.

    For ``(Abc-12),`` these are ``(Aa-99),`` and ``(Aa-9),`` and ``Aa-99`` and ``abc-99``.
    """
    classes = vocabulary.translate(_shape_of)
    is_run_start = np.zeros(len(classes.codes), bool)
    is_run_start[run_bounds(classes.codes, classes.bounds)[:-1]] = True
    shape_mask = is_run_start | (classes.codes == ord("9"))
    shapes = [
        classes.keep(shape_mask),
        classes.keep(is_run_start),
        classes.keep(shape_mask & classes.classify(_is_core_character)),
    ]
    shape_hashes = [
        mix64(shape.hashes() + np.uint64(index)) for index, shape in enumerate(shapes)
    ]
    return np.array([*shape_hashes, _spelling_features(vocabulary)])


def _build_labelled_sentence(
    text: str, spans: list[Span], kinds: tuple[str, ...]
) -> Sentence:
    words = Words.split(Strings.of([text]), is_visible)
    states = np.zeros(len(words.ids), np.int64)
    for start, end, kind in spans:
        overlapping = np.flatnonzero((words.starts < end) & (words.ends > start))
        states[overlapping] = 2 * kinds.index(kind) + 2
        states[overlapping[:1]] -= 1
    return [
        text[start:end] for start, end in zip(words.starts, words.ends, strict=True)
    ], states


def train_pii_tagger(examples: DataFrame, max_examples: int = 5_000) -> PiiTagger:
    """Train the tagger on up to ``max_examples`` rows, each with a ``text`` and its (start, end, kind) ``spans``.

    PII kinds are inferred from the examples. Null texts and span lists are treated as empty, and spans with a null
    field are skipped. A tagger trained on no examples predicts no spans.
    """
    lines = materialize(examples.select(sanitize_text().alias("text"), "spans"))
    labelled = []
    for text, spans in bounded_sample(lines, max_examples, "text", "spans").collect():
        span_tuples = [
            (span["start"], span["end"], span["kind"]) for span in spans or [] if span
        ]
        labelled.append((text, [span for span in span_tuples if None not in span]))
    kinds = tuple(sorted({kind for _, spans in labelled for _, _, kind in spans}))
    sentences = [
        _build_labelled_sentence(text, spans, kinds) for text, spans in labelled
    ]
    max_words = max(
        (
            len(text[start:end].split())
            for text, spans in labelled
            for start, end, _ in spans
        ),
        default=0,
    )
    return PiiTagger(
        kinds,
        Crf.fit(
            sentences, _extract_features, 2 * len(kinds) + 1, CONTEXT_RADIUS, l2=0.1
        ),
        max_words + CONTEXT_RADIUS,
    )


def _trim_span(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim surrounding quotes, brackets and punctuation. Keep a leading parenthesis that closes within the span."""
    value = text[start:end].lstrip(OPENING)
    start = end - len(value)
    value = value.rstrip(CLOSING + ")")
    if value.startswith("(") and value.count("(") > value.count(")"):
        start, value = start + 1, value[1:]
    return start, start + len(value)


def _dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, Strings, np.ndarray]:
    """Return ``ids``, ``vocabulary`` and ``bounds`` as in ``Words.split``, decoding only the vocabulary from UTF-8."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    decoded = Strings.of([get_byte_buffers(words.dictionary)[0].tobytes().decode()])
    vocabulary = Strings(
        decoded.codes, lengths_to_bounds(pc.utf8_length(words.dictionary).to_numpy())
    )
    counts = np.bincount(
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(), minlength=len(texts)
    )
    return words.indices.to_numpy(), vocabulary, lengths_to_bounds(counts)


def _compress_vocabulary(crf: Crf, vocabulary: Strings) -> tuple[np.ndarray, Strings]:
    """Return a word id mapping and a reduced vocabulary that produces the same scores.

    Words with no spelling weights differ only by shape, so one representative is kept per shape.
    """
    shape_ids, _ = vocabulary.translate(_shape_of).distinct()
    is_known = pc.is_in(
        _spelling_features(vocabulary), pa.array(crf.attributes)
    ).to_numpy(zero_copy_only=False)
    groups = np.where(is_known, len(shape_ids) + np.arange(len(shape_ids)), shape_ids)
    _, representatives, id_map = np.unique(
        groups, return_index=True, return_inverse=True
    )
    lengths = vocabulary.lengths[representatives]
    return id_map, Strings(
        vocabulary.codes[concat_ranges(vocabulary.bounds[representatives], lengths)],
        lengths_to_bounds(lengths),
    )


def _predict_spans(tagger: PiiTagger, column: pa.Array) -> Iterator[tuple[int, Span]]:
    """Yield (row index, span) for every span on each text's Viterbi path."""
    ids, vocabulary, bounds = _dictionary_encode_words(column)
    id_map, reduced_vocabulary = _compress_vocabulary(tagger.crf, vocabulary)
    scores = tagger.crf.scores(reduced_vocabulary, id_map[ids], bounds)
    states = Lattice(bounds).viterbi(scores, tagger.crf.transitions)
    # Word offsets are only needed for texts with at least one tagged word.
    tagged_rows = np.flatnonzero(segment_sums(states, bounds))
    states = states[concat_ranges(bounds[tagged_rows], np.diff(bounds)[tagged_rows])]
    texts = column.take(tagged_rows).to_pylist()
    words = Words.split(Strings.of(texts), is_visible)
    kind_ids = (states + 1) // 2
    span_bounds = run_bounds(
        np.cumsum(states % 2) * len(scores) + kind_ids, words.bounds
    )
    text_ids = parent_indices(words.bounds)
    ends = words.ends
    for run in np.flatnonzero(states[span_bounds[:-1]] % 2 == 1):
        first = span_bounds[run]
        last = span_bounds[run + 1] - 1
        if (
            last - first >= tagger.max_span_words
            and (words.ids[first : last + 1] == words.ids[first]).all()
        ):
            continue
        start, end = _trim_span(
            texts[text_ids[first]], int(words.starts[first]), int(ends[last])
        )
        if start < end:
            yield tagged_rows[text_ids[first]], (
                start,
                end,
                tagger.kinds[kind_ids[first] - 1],
            )


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (span[0], (*PATTERN_KINDS, span[2]).index(span[2]))
    )


def _subtract_spans(text: str, span: Span, covered: np.ndarray) -> Iterator[Span]:
    """Yield the parts of a span outside the ``covered`` mask, skipping remainders with no alphanumeric characters."""
    start, end, kind = span
    if not covered[start:end].any():
        yield span
        return
    bounds = start + np.flatnonzero(
        np.diff(covered[start:end], prepend=True, append=True)
    )
    for part_start, part_end in bounds.reshape(-1, 2).tolist():
        part = text[part_start:part_end]
        if any(map(str.isalnum, part)):
            yield *_trim_span(
                text,
                part_end - len(part.lstrip(CLOSING).lstrip()),
                part_start + len(part.rstrip()),
            ), kind


def _find_pii_spans(tagger: PiiTagger, column: pa.Array) -> Columns:
    texts = column.to_pylist()
    pattern_matches = [_sort_spans(list(pattern_spans(text))) for text in texts]
    spans = [list(row_spans) for row_spans in pattern_matches]
    covered = {}
    for row, span in _predict_spans(tagger, column):
        if row not in covered:
            covered[row] = np.zeros(len(texts[row]), bool)
            for start, end, _ in pattern_matches[row]:
                covered[row][start:end] = True
        spans[row] += _subtract_spans(texts[row], span, covered[row])
    return {
        "pattern_spans": pattern_matches,
        "pii_spans": [_sort_spans(row_spans) for row_spans in spans],
    }


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add PII spans for the full ``text`` of each row, as end-exclusive code point offsets sorted by start.

    ``pattern_spans`` holds emails, IP addresses, card numbers and international phone numbers validated by patterns
    and checksums. ``pii_spans`` holds those plus the tagger's Viterbi predictions, such as local phone numbers,
    obfuscated emails, national ids, names with titles and street addresses. If a prediction overlaps a pattern match,
    its non-overlapping parts are kept. A prediction is rejected only if it is a single word repeated more than
    ``max_span_words`` times.

    Null or empty texts have no spans. All rows and columns are preserved, except that existing columns with output
    names are overwritten.
    """
    return annotate(
        docs,
        partial(_find_pii_spans, tagger),
        f"pattern_spans {SPAN_TYPE}, pii_spans {SPAN_TYPE}",
        2 * CHUNK_BYTES,
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for start, end, kind in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def redact_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder such as ``[EMAIL]``, merging overlapping spans.

    All rows and columns are preserved. Texts without PII are unchanged, and null texts become empty strings.
    """

    def redact_batch(column: pa.Array) -> Columns:
        return {
            "text": list(
                map(
                    _mask_spans,
                    column.to_pylist(),
                    _find_pii_spans(tagger, column)["pii_spans"],
                )
            )
        }

    return annotate(docs, redact_batch, "text string", 2 * CHUNK_BYTES)
