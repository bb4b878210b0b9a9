"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Of the k-grams in each window of words, the one with the smallest hash is a fingerprint. Two texts that share a
whole window choose the same one there. Joining fingerprints therefore finds every shared window, and comparing the
words on both sides of a hit tells exactly how far the match goes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from foliolake.llm.corpus import deduplicate_by_id, join_by_id, union_all
from foliolake.runtime import (
    quoted,
    repartition_if_small,
    materialize,
    materialize_with_metrics,
)

# Anything but ASCII punctuation, white space and control characters.
WORD = r"[\p{Alnum}\P{ASCII}]+"
# Fingerprints of the benchmark are broadcast up to this size. Beyond it, each is shared among as many tasks.
BROADCAST_BYTES, SALTS = 64 * 2**20, 16


def _tokenize(text: Column) -> Column:
    lowered = translate(coalesce(text, lit("")), ascii_uppercase, ascii_lowercase)
    # Bytes hash faster than strings, whose collation is looked up every time.
    return regexp_extract_all(lowered, lit(WORD), 0).cast("array<binary>")


def _map_sliding_windows(
    values: str, width: int, combine: Callable[..., Column]
) -> Column:
    """``combine`` applied to every ``width`` consecutive elements of an array."""
    array = col(values)
    each = transform(
        sequence(lit(0), size(array) - width),
        lambda first: combine(*(array[first + i] for i in range(width))),
    )
    return when(size(array) >= width, each).otherwise(F.array())


def _winnow(texts: DataFrame, span: int, gram_words: int) -> DataFrame:
    """Add the hashes of all ``grams`` of ``words``, and the ``minima`` of those within each ``span`` words."""
    hashed = texts.withColumn(
        "grams", _map_sliding_windows("words", min(gram_words, span), xxhash64)
    )
    choices = span - gram_words + 1
    return hashed.withColumn(
        "minima",
        (
            _map_sliding_windows("grams", choices, F.least)
            if choices > 1
            else col("grams")
        ),
    )


def _extract_fingerprints(
    texts: DataFrame, span: int, gram_words: int, reach: int
) -> DataFrame:
    """A row per chosen k-gram: its ``position``, and up to ``reach`` words ``before`` it and from it ``onward``."""
    choices = max(span - gram_words + 1, 1)
    positions = transform(
        "minima",
        lambda least, first: (
            first + array_position(F.slice("grams", first + 1, choices), least) - 1
        ),
    )

    def described(position: Column) -> Column:
        behind = F.least(position, lit(reach))
        return struct(
            col("grams")[position].alias("fingerprint"),
            position.alias("position"),
            reverse(F.slice("words", position - behind + 1, behind)).alias("before"),
            F.slice("words", position + 1, reach).alias("onward"),
        )

    chosen = inline(transform(array_distinct(positions.cast("array<int>")), described))
    kept = [name for name in texts.columns if name != "words"]
    return (
        _winnow(texts, span, gram_words)
        .select(*kept, chosen)
        .withColumn("span", lit(span))
    )


def _build_benchmark_index(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> tuple[DataFrame, list[int], bool]:
    """The benchmark's fingerprints, the spans they were winnowed over, and whether they may be broadcast.

    An item shorter than a window has to occur whole. It is winnowed over the greatest power of two that it fills,
    so that documents need only a few kinds of fingerprint.
    """
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize(col("text")).alias("words")
    )
    items = materialize(
        items.withColumn("needed", F.least(size("words"), lit(window_words)))
    )
    index = _extract_fingerprints(
        items.filter(col("needed") == window_words),
        window_words,
        gram_words,
        window_words,
    )
    lengths = [row[0] for row in items.select("needed").distinct().collect()]
    short_spans = sorted(
        {
            2 ** (length.bit_length() - 1)
            for length in lengths
            if 0 < length < window_words
        }
    )
    for span in short_spans:
        fitting = items.filter(
            col("needed").between(span, min(2 * span, window_words) - 1)
        )
        index = index.union(
            _extract_fingerprints(fitting, span, gram_words, window_words)
        )

    index = (
        index.drop("position")
        .distinct()
        .withColumnsRenamed({"before": "item_before", "onward": "item_onward"})
    )
    # A row in memory has up to 16 bytes of overhead per word and per column.
    context = concat("item_before", "item_onward").cast("array<string>")
    row_bytes = octet_length(concat_ws("", "item_id", context)) + 32 * window_words + 96
    stored, measured = materialize_with_metrics(index, {"bytes": F.sum(row_bytes)})
    return (
        stored,
        [*short_spans, window_words],
        (measured["bytes"] or 0) <= BROADCAST_BYTES,
    )


def _join_index(
    rows: DataFrame, index: DataFrame, is_small: bool, keys: Sequence[str], how: str
) -> DataFrame:
    if is_small:
        return rows.join(broadcast(index), list(keys), how)
    salted = rows.withColumn("salt", pmod(xxhash64("doc_id"), lit(SALTS)))
    copied = index.withColumn(
        "salt", explode(sequence(lit(0).cast("long"), lit(SALTS - 1)))
    )
    return salted.join(copied, [*keys, "salt"], how).drop("salt")


def _common_prefix_length(left: str, right: str) -> Column:
    same = zip_with(left, right, lambda a, b: coalesce(a == b, lit(False)))
    return (array_position(array_append(same, False), False) - 1).cast("int")


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """``doc_id``, ``item_id`` and overlapping ranges of words, ``start`` to ``end``, that cover all shared windows."""
    if not 1 <= gram_words <= window_words:
        raise ValueError(
            "A k-gram needs at least one word and at most as many as a window"
        )
    index, spans, is_small = _build_benchmark_index(benchmark, window_words, gram_words)

    def split(rows: DataFrame) -> DataFrame:
        return repartition_if_small(rows).select(
            "doc_id", _tokenize(col("text")).alias("words")
        )

    # Bare fingerprints find the few documents for which it is worth carrying words along.
    bare = split(texts).withColumn("chosen", F.array().cast("array<bigint>"))
    for span in spans:
        bare = _winnow(bare, span, gram_words).withColumn(
            "chosen", array_union("chosen", "minima")
        )
    bare = bare.select("doc_id", explode_outer("chosen").alias("fingerprint"))
    found = _join_index(
        bare, index.select("fingerprint").distinct(), is_small, ["fingerprint"], "semi"
    )
    suspects = split(join_by_id(texts, found.select("doc_id").distinct(), "semi"))

    described = union_all(
        [
            _extract_fingerprints(suspects, span, gram_words, window_words)
            for span in spans
        ]
    )
    extended = _join_index(
        described, index, is_small, ["span", "fingerprint"], "inner"
    ).withColumns(
        {
            "start": col("position") - _common_prefix_length("before", "item_before"),
            "end": col("position") + _common_prefix_length("onward", "item_onward"),
        }
    )
    return extended.filter(col("end") - col("start") >= col("needed")).select(
        "doc_id", "item_id", "start", "end"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """For every document, which of its words lie in ``window_words`` consecutive words of a benchmark item.

    Returns ``doc_id``, ``n_words``, ``hit_words`` (their sorted positions from 0) and ``item_ids`` (sorted as
    strings). Words are runs of digits, ASCII letters and characters beyond ASCII; A to Z count as lower case. An
    item of fewer words is one window.

    Null and empty texts have no words and match nothing. An item without an id marks words but is not listed, and
    items that share an id count as one. Documents without an id are left out; of those that share one, the greatest
    text counts. Other columns are ignored. An empty benchmark leaves every document clean.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    ranges = collect_set(struct("start", "end"))
    positions = flatten(
        transform(ranges, lambda found: sequence(found["start"], found["end"] - 1))
    )
    hits = _find_matches(texts, benchmark, window_words, gram_words).groupBy("doc_id")
    hits = hits.agg(
        array_distinct(positions).alias("hit_words"),
        collect_set("item_id").alias("item_ids"),
    )
    n_words = regexp_count(coalesce("text", lit("")), lit(WORD)).cast("long")
    counted = repartition_if_small(texts).select("doc_id", n_words.alias("n_words"))
    listed = {
        name: sort_array(coalesce(name, F.array()))
        for name in ("hit_words", "item_ids")
    }
    return counted.join(hits, "doc_id", "left").withColumns(listed)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """The documents, with all their columns, in which ``find_contamination`` finds nothing."""
    docs = deduplicate_by_id(docs)
    found = _find_matches(
        docs.select("doc_id", "text"), benchmark, window_words, gram_words
    )
    return join_by_id(docs, found.select("doc_id").distinct(), "anti").select(
        *map(quoted, docs.columns)
    )
