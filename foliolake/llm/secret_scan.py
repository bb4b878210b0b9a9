"""Secret scanning: a regex finds candidate credentials and a random forest filters out false positives.

Matching, feature extraction and inference all use built-in SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    left,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from foliolake.llm.corpus import bounded_sample, deduplicate_by_id, stash_and_count
from foliolake.llm.sql_forest import SqlForest
from foliolake.runtime import repartition_if_small, materialize

# Matches a long key-like token, or a value after an assignment or a phrase such as "bearer" or "password is".
# After a space, a long token takes precedence over the value containing it, so a key in a URL or call is scored alone.
CANDIDATE_PATTERN = (
    r"""(?<=[=:]["']|[=:] ["'])[^\s"']{8,}+(?=["'])"""
    r"""|(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{16,}+)*+(?:={1,2}(?![\w"']))?"""
    r"""|(?<==)[^\s"'&;,=]{8,}+"""
    r"""|(?<=[ \t])(?i:(?<=[=:].|bearer.)|(?<= is )(?<=(?:key|password|secret|token) is ))"""
    r"""(?![^\s"'&;,=]*?[\w+/-]{20})[^\s"'&;,=]{8,}+"""
)
# Context keywords and path substrings that suggest either a real credential or a false positive.
SECRET_KEYWORD_PATTERN = "api|auth|bearer|credential|key|pass|pwd|secret|token"
BENIGN_KEYWORD_PATTERN = r"checksum|commit|digest|etag|example|hash|md5|revision|sha\d|uuid|version|(\b|_)id\b"
SECRET_PATH_PATTERN = r"conf|credential|deploy|\.env|prod|secret|setting"
BENIGN_PATH_PATTERN = r"doc|example|fixture|lock|mock|sample|test"
NEIGHBOUR_CHARS, FRAGMENT_CHARS = 32, 4
# Candidates have at least 8 characters, so this many alternating gaps and candidates cover the context window.
NEIGHBOUR_PARTS = 2 * math.ceil(NEIGHBOUR_CHARS / 8)
# Character classes used for the transition features.
CHARACTER_CLASSES = {
    "lower": "[a-z]",
    "upper": "[A-Z]",
    "digit": "[0-9]",
    "other": "[^a-zA-Z0-9]",
}

FINDING_COLUMNS = ("candidate", "before", "after", "path")


@dataclass(frozen=True)
class SecretModel:
    """A character n-gram ``dictionary`` and a fitted ``forest``, which is None if there was no training data."""

    dictionary: tuple[str, ...]
    forest: SqlForest | None


def find_candidates(docs: DataFrame, path_col: str | None = "source") -> DataFrame:
    """Return one row per ``candidate`` in each full text, with the same-line context ``before`` and ``after`` it.

    ``start`` and ``end`` are code point offsets. ``path_col`` names the column holding the document's source path.

    Null or empty text has no candidates. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Other columns are ignored, and empty input produces an empty result.
    """
    path = col(path_col).cast("string") if path_col else lit("")
    texts_df = repartition_if_small(
        deduplicate_by_id(docs.select("doc_id", "text", path.alias("path")))
    )
    # Delimit candidates with NUL in one regex pass, so splitting yields alternating gaps and candidates.
    delimited_text = regexp_replace(
        replace("text", lit("\0"), lit(" ")), CANDIDATE_PATTERN, "\0$0\0"
    )
    parts = col("parts")

    def build_finding(index: Column) -> Column:
        # Context can include other candidates. Joining nearby parts avoids scanning from the start to each offset.
        context_start = greatest(index - NEIGHBOUR_PARTS, lit(0))
        before = array_join(
            F.slice(parts, context_start + 1, index - context_start), ""
        )
        after = array_join(F.slice(parts, index + 2, NEIGHBOUR_PARTS), "")
        return struct(
            parts[index].alias("candidate"),
            substring_index(right(before, lit(NEIGHBOUR_CHARS)), "\n", -1).alias(
                "before"
            ),
            substring_index(left(after, lit(NEIGHBOUR_CHARS)), "\n", 1).alias("after"),
            (F.length(parts[index - 1]) + F.length(parts[index])).alias("advance"),
            index.alias("number"),
        )

    findings = when(
        F.size(parts) > 1,
        transform(sequence(lit(1), F.size(parts) - 2, lit(2)), build_finding),
    )
    candidates_df = texts_df.select(
        "doc_id", "path", split(delimited_text, "\0").alias("parts")
    )
    candidates_df = candidates_df.select("doc_id", "path", inline(findings))
    end = F.sum("advance").over(Window.partitionBy("doc_id").orderBy("number"))
    return candidates_df.select(
        "doc_id",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        *FINDING_COLUMNS,
    )


def _character_ngrams(text: Column) -> Column:
    """Extract all overlapping character n-grams of length ``FRAGMENT_CHARS`` from the lowercased text."""
    return regexp_extract_all(lower(text), lit(f"(?s)(?=(.{{{FRAGMENT_CHARS}}}))"), 1)


def learn_dictionary(docs: DataFrame, size: int = 4096) -> tuple[str, ...]:
    """Return the ``size`` most frequent character n-grams of the plain alphabetic words in the corpus."""
    words_df = repartition_if_small(docs.select("text")).select(
        explode(split("text", " ")).alias("word")
    )
    word_counts_df = (
        words_df.filter(octet_length("word") >= FRAGMENT_CHARS).groupBy("word").count()
    )
    plain_word = regexp_extract("word", "^([A-Za-z][a-z]+)[.,;:!?]?$", 1)
    ngrams_df = word_counts_df.select(
        explode(_character_ngrams(plain_word)).alias("fragment"), "count"
    )
    ranked_df = (
        ngrams_df.groupBy("fragment")
        .agg(F.sum("count").alias("n"))
        .orderBy(desc("n"), "fragment")
    )
    return tuple(row["fragment"] for row in ranked_df.take(size))


def candidate_features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    """Build the feature columns: length, character transitions, dictionary coverage, path and context keywords."""
    candidate, before, after, path = (
        coalesce(name, lit("")) for name in FINDING_COLUMNS
    )
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    # Alphabetic n-grams need no escaping, and one SQL IN list turns them into a hash set with a single JVM call.
    in_list = ", ".join(
        f"'{ngram}'" for ngram in ("", *filter(str.isalpha, dictionary))
    )
    n_known_ngrams = expr(
        f"size(filter(fragments, fragment -> fragment IN ({in_list})))"
    )
    features = {
        "length": length,
        **{
            f"{a}_to_{b}": match_ratio(
                f"{CHARACTER_CLASSES[a]}(?={CHARACTER_CLASSES[b]})"
            )
            for a in CHARACTER_CLASSES
            for b in CHARACTER_CLASSES
        },
        "same_character": match_ratio(r"(.)(?=\1)"),
        "hexadecimal": match_ratio("[0-9a-fA-F]"),
        "dictionary_coverage": n_known_ngrams / greatest(F.size("fragments"), lit(1)),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_word_before": before.rlike(
            rf"(?i)({SECRET_KEYWORD_PATTERN})\w*\W+(\w{{1,3}}\W+)?$"
        ),
        "harmless_word_before": before.rlike(f"(?i){BENIGN_KEYWORD_PATTERN}"),
        "harmless_word_after": after.rlike(f"(?i){BENIGN_KEYWORD_PATTERN}"),
        "secret_path": path.rlike(f"(?i){SECRET_PATH_PATTERN}"),
        "harmless_path": path.rlike(f"(?i){BENIGN_PATH_PATTERN}"),
    }
    return {name: value.cast("double") for name, value in features.items()}


def _with_features(findings_df: DataFrame, dictionary: tuple[str, ...]) -> DataFrame:
    ngrams_df = findings_df.withColumn(
        "fragments", _character_ngrams(coalesce("candidate", lit("")))
    )
    return ngrams_df.withColumn(
        "features", array(*candidate_features(dictionary).values())
    )


def train_secret_filter(
    findings_df: DataFrame,
    dictionary: tuple[str, ...],
    max_findings: int = 50_000,
    trees: int = 40,
    depth: int = 8,
) -> SecretModel:
    """Fit the forest on up to ``max_findings`` rows with the ``find_candidates`` schema and an ``is_secret`` label.

    Unlabelled rows are dropped, other nulls are treated as empty strings, and rows are not deduplicated.
    """
    labelled_df = materialize(
        findings_df.select(*FINDING_COLUMNS, col("is_secret").cast("boolean")).dropna(
            subset="is_secret"
        )
    )
    sample_df = _with_features(
        bounded_sample(labelled_df, max_findings, *FINDING_COLUMNS, "is_secret"),
        dictionary,
    )
    train_df, n_rows = stash_and_count(sample_df.select("features", "is_secret"))
    return SecretModel(
        dictionary,
        (
            SqlForest.fit(train_df, "features", "is_secret", trees, depth)
            if n_rows
            else None
        ),
    )


def score_findings(findings_df: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``score``, the predicted probability of a real credential. All rows score 1 if the model has no forest."""
    if model.forest is None:
        return findings_df.withColumn("score", lit(1.0))
    input_df = findings_df.select(
        *FINDING_COLUMNS, struct(findings_df.drop("score")["*"]).alias("row")
    )
    score = model.forest.probability(col("features"))
    return _with_features(input_df, model.dictionary).select(
        "row.*", score.alias("score")
    )


def secrets_by_document(
    docs: DataFrame, scored_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return ``n_candidates`` and ``secrets`` (candidates scoring at least ``threshold``) for each id in ``docs``.

    Each secret has ``start``, ``end`` and ``score`` fields; the secret value itself is omitted.
    """
    secret = when(col("score") >= threshold, struct("start", "end", "score"))
    per_doc_df = scored_df.groupBy("doc_id").agg(
        count("*").alias("n"), sort_array(collect_list(secret)).alias("secrets")
    )
    joined_df = (
        docs.select("doc_id").dropna().distinct().join(per_doc_df, "doc_id", "left")
    )
    return joined_df.select(
        "doc_id",
        coalesce("n", lit(0)).alias("n_candidates"),
        coalesce("secrets", array()).alias("secrets"),
    )
