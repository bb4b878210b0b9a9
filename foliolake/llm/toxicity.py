"""Toxic span detection and document scoring with a conditional random field (CRF)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    least,
    log,
)

from foliolake.llm.chains import Lattice
from foliolake.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    annotate,
    bounded_sample,
    deduplicate_by_id,
    join_by_id,
    map_chunks,
    sanitize_text,
)
from foliolake.llm.crf import Crf
from foliolake.llm.strings import (
    Strings,
    Words,
    lengths_to_bounds,
    is_wordlike,
    build_struct_lists,
    parent_indices,
    concat_ranges,
    extend_hashes,
    true_runs,
)
from foliolake.runtime import materialize, materialize_with_metrics

# Features are the word itself and its prefixes of these lengths, so a stem generalizes to unseen suffixes.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# A word's hash covers its length and this many leading characters.
WORD_CHARACTERS = 32
# Minimum fraction of the documents containing a cue that must be toxic.
MIN_CUE_PRECISION = 0.6
# Approximate number of recurring words and stems per document that could correlate with toxicity by chance.
NEGATIVES_PER_DOCUMENT = 30
PASSAGE_WORDS = 8

SPANS_SCHEMA = (
    "toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"
)


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the training data. Sampling is hash-based; scoring always covers every document."""

    documents: int = 50_000
    cues: int = 20_000
    passages_per_kind: int = 4_000


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger (state 1 is toxic) and logistic regression weights that map its marginals to a document score."""

    tagger: Crf
    calibration: np.ndarray


def _extract_features(vocabulary: Strings) -> np.ndarray:
    """Return feature hashes of the lowercased words: one row per stem length, then one for the whole word."""
    codes = vocabulary.translate(str.lower).codes
    lengths = vocabulary.lengths
    hashes = np.zeros(len(vocabulary), np.uint64)
    active_idx = np.arange(len(vocabulary))
    stems = []
    for pos in range(WORD_CHARACTERS):
        active_idx = active_idx[lengths[active_idx] > pos]
        hashes[active_idx] = extend_hashes(
            hashes[active_idx], codes[vocabulary.bounds[active_idx] + pos]
        )
        if pos + 1 in STEM_LENGTHS:
            stems.append(hashes + np.uint64(pos))
    return np.array([*stems, extend_hashes(hashes, lengths)])


def _attribute_counts(batch: pa.RecordBatch) -> Columns:
    """Compute each attribute's toxic and total document frequency in a chunk, plus a 64-bit sketch of its contexts.

    A document with ``n`` distinct words sharing a stem has weight ``1 + ln n`` for that stem. This surfaces rare
    variants of an insult from only a few documents, without letting one long document dominate.
    """
    words = Words.split(Strings.of(batch["text"]), is_wordlike)
    features = _extract_features(words.vocabulary)
    doc_idx = parent_indices(words.bounds)
    labels = batch["toxic"].to_numpy()
    attributes, attribute_ids = np.unique(features, return_inverse=True)
    attribute_ids = attribute_ids.reshape(features.shape)

    def count_pairs(
        item_ids: np.ndarray, doc_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pairs, counts = np.unique_counts(
            item_ids.astype(np.int64) * len(batch) + doc_indices
        )
        return *np.divmod(pairs, len(batch)), counts

    pair_words, pair_docs, _ = count_pairs(words.ids, doc_idx)
    pair_attributes, pair_docs, n_words = count_pairs(
        attribute_ids[:, pair_words], pair_docs
    )
    weight = 1 + np.log(n_words)

    word_hashes = features[-1][words.ids]
    in_toxic_doc = labels[doc_idx] == 1
    context_bits = np.uint64(1) << (
        extend_hashes(np.roll(word_hashes, 1), np.roll(word_hashes, -1)) % np.uint64(64)
    )
    sketches = np.zeros(len(attributes), np.uint64)
    for row in attribute_ids:
        np.bitwise_or.at(
            sketches, row[words.ids[in_toxic_doc]], context_bits[in_toxic_doc]
        )
    return {
        "attribute": attributes.view(np.int64),
        "toxic": np.bincount(
            pair_attributes, weight * labels[pair_docs], len(attributes)
        ),
        "documents": np.bincount(pair_attributes, weight, len(attributes)),
        "contexts": sketches.view(np.int64),
    }


def _find_cues(
    labelled_docs: DataFrame, n_toxic: int, n_documents: int, limit: int
) -> np.ndarray:
    """Return hashes of the words and stems that occur in toxic documents far more often than expected by chance.

    Support is capped at the number of distinct contexts, so duplicates of one document do not make all of its
    rare words look toxic.
    """
    schema = "attribute bigint, toxic double, documents double, contexts bigint"
    counts = map_chunks(
        labelled_docs, _attribute_counts, schema, 2 * CHUNK_BYTES
    ).groupBy("attribute")
    # Linear counting estimate. A saturated sketch yields null, so support falls back to the toxic document count.
    n_contexts = -64 * log(1 - bit_count(bit_or("contexts")) / 64)
    support = least(F.sum("toxic"), n_contexts)
    precision = support / (support + F.sum("documents") - F.sum("toxic") + 0.5)
    log_lift = log(precision * (n_documents + 2) / (n_toxic + 1))
    attribute_scores = counts.agg(
        precision.alias("precision"), (support * log_lift).alias("evidence")
    )
    min_evidence = math.log(NEGATIVES_PER_DOCUMENT * (n_documents + 1))
    cues = attribute_scores.filter(
        (col("precision") >= MIN_CUE_PRECISION) & (col("evidence") >= min_evidence)
    )
    top_cues = cues.orderBy(desc("evidence"), "attribute").limit(limit)
    return top_cues.toArrow()["attribute"].to_numpy().view(np.uint64)


def _label_passages(cues: np.ndarray, batch: pa.RecordBatch) -> Columns:
    """Select passages with a cue and each non-toxic document's middle passage. Tag cues only in toxic documents."""
    words = Words.split(Strings.of(batch["text"]), is_wordlike)
    is_cue = np.isin(_extract_features(words.vocabulary), cues).any(axis=0)[words.ids]
    is_toxic = batch["toxic"].to_numpy() == 1
    n_passages = -(-words.counts // PASSAGE_WORDS)
    doc_idx = parent_indices(lengths_to_bounds(n_passages))
    passage_idx = concat_ranges(np.zeros_like(n_passages), n_passages)
    starts = words.bounds[doc_idx] + passage_idx * PASSAGE_WORDS
    ends = np.minimum(starts + PASSAGE_WORDS, words.bounds[doc_idx + 1])
    cumulative_cues = lengths_to_bounds(is_cue)
    has_cue = cumulative_cues[ends] > cumulative_cues[starts]
    is_selected = has_cue | (
        ~is_toxic[doc_idx] & (passage_idx == n_passages[doc_idx] // 2)
    )

    lengths = (ends - starts)[is_selected]
    token_idx = concat_ranges(starts[is_selected], lengths)
    bounds = lengths_to_bounds(lengths).astype(np.int32)
    tokens = pa.array(words.vocabulary.to_list(), pa.string()).take(
        words.ids[token_idx]
    )
    tags = (is_cue & is_toxic[parent_indices(words.bounds)])[token_idx]
    return {
        "words": pa.ListArray.from_arrays(bounds, tokens),
        "toxic": pa.ListArray.from_arrays(bounds, tags),
    }


def train_tagger(
    passages: DataFrame, passages_per_kind: int = TrainingLimits.passages_per_kind
) -> Crf:
    """Fit the tagger on labelled tokens, given as equal-length ``words`` and ``toxic`` arrays without nulls.

    Invalid rows are skipped. Toxic and non-toxic passages are each capped at ``passages_per_kind``.
    """
    valid_passages = passages.select("words", col("toxic").cast("array<int>")).filter(
        "size(words) = size(toxic) AND NOT exists(words, w -> w IS NULL) AND forall(toxic, t -> t IN (0, 1))"
    )
    distinct_passages = materialize(valid_passages.distinct())
    class_dfs = [
        distinct_passages.filter(array_contains("toxic", 1) == is_toxic)
        for is_toxic in (True, False)
    ]
    sentences = [
        row
        for df in class_dfs
        for row in bounded_sample(df, passages_per_kind, "words", "toxic").collect()
    ]
    return Crf.fit(sentences, _extract_features, n_states=2, reach=0, l2=0.1)


def _tag_toxic_spans(tagger: Crf, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """Return each text's calibration features and its spans of words with toxicity probability above 0.5."""
    words = Words.split(Strings.of(texts), is_wordlike)
    scores = tagger.scores(words.vocabulary, words.ids, words.bounds)
    toxic_probs = Lattice(words.bounds).marginals(scores, tagger.transitions)[0][1]
    doc_idx = parent_indices(words.bounds)
    max_prob = np.zeros(len(texts))
    np.maximum.at(max_prob, doc_idx, toxic_probs)
    # Squaring prevents the small marginals of thousands of non-toxic words from accumulating.
    sum_squares = np.bincount(doc_idx, toxic_probs**2, len(texts))
    density = 100 * sum_squares / np.maximum(words.counts, 50)
    features = np.column_stack(
        (np.ones(len(texts)), max_prob, np.log1p(sum_squares), np.sqrt(density))
    )

    starts, ends = true_runs(toxic_probs > 0.5, words.bounds)
    prefix_sums = np.concatenate(([0], np.cumsum(toxic_probs)))
    mean_prob = (prefix_sums[ends] - prefix_sums[starts]) / (ends - starts)
    spans = {
        "start": words.starts[starts],
        "end": words.ends[ends - 1],
        "probability": mean_prob,
    }
    return features, build_struct_lists(np.searchsorted(starts, words.bounds), **spans)


def _calibrate(labelled_docs: DataFrame, tagger: Crf) -> np.ndarray:
    """Fit a document-level logistic regression, regularized towards a prior where one clearly toxic word suffices."""

    def build_training_rows(batch: pa.RecordBatch) -> Columns:
        return {
            "row": np.column_stack(
                (_tag_toxic_spans(tagger, batch["text"])[0], batch["toxic"].to_numpy())
            ).tolist()
        }

    prior = np.array([-4.0, 4.0, 1.0, 1.0])
    rows = (
        map_chunks(
            labelled_docs, build_training_rows, "row array<double>", 2 * CHUNK_BYTES
        )
        .toArrow()["row"]
        .to_pylist()
    )
    training_data = np.array(sorted(rows)).reshape(-1, len(prior) + 1)
    features, labels, weights = training_data[:, :-1], training_data[:, -1], prior

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * labels) * (features @ candidate)).sum()
            + ((candidate - prior) ** 2).sum() / 2
        )

    for _ in range(20):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        weights = min(
            (weights - step / 4**n_backtracks for n_backtracks in range(5)), key=loss
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    passages: DataFrame | None = None,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train a toxicity model from document ``labels`` (``toxic`` is 0 or 1) and optional token-level labels.

    If no ``passages`` are given for ``train_tagger``, token labels are derived by weak supervision: words and stems
    that distinguish toxic documents are tagged wherever they occur in a toxic document.

    Null labels and null ids are skipped. Conflicting labels resolve to toxic; for duplicate document ids, the
    greatest text is used. Without any toxic examples, the model classifies nothing as toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    doc_labels = bounded_sample(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
        limits.documents,
        "doc_id",
    )
    texts = deduplicate_by_id(docs.select("doc_id", sanitize_text().alias("text")))
    metrics = {"toxic": count_if(col("toxic") == 1), "all": count("*")}
    labelled_docs, counts = materialize_with_metrics(
        join_by_id(texts, doc_labels).select("text", "toxic"), metrics
    )
    if passages is None:
        cues = _find_cues(labelled_docs, counts["toxic"], counts["all"], limits.cues)
        passages = map_chunks(
            labelled_docs,
            partial(_label_passages, cues),
            "words array<string>, toxic array<boolean>",
        )
    tagger = train_tagger(passages, limits.passages_per_kind)
    return ToxicityModel(tagger, _calibrate(labelled_docs, tagger))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and ``toxic_spans`` as end-exclusive code point offsets.

    The forward-backward algorithm gives each word's toxicity probability, and the score combines their maximum,
    sum of squares and density. Null or empty text gets the baseline score and no spans. All rows are preserved.
    Other columns pass through, but any that share a name with an output column are overwritten.
    """

    def score_texts(texts: pa.Array) -> Columns:
        features, spans = _tag_toxic_spans(model.tagger, texts)
        return {"score": _sigmoid(features @ model.calibration), "toxic_spans": spans}

    return annotate(docs, score_texts, f"score double, {SPANS_SCHEMA}", 3 * CHUNK_BYTES)
