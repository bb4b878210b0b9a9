"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliolake.runtime import create_local_df
from tests.support import collect_dicts

# Edge cases: null, blank, a single word, non-Latin scripts, and all kinds of whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "ONE",
    "\x00",
    "a b c　 d\x85e \x1c f",
    "İstanbul ΟΔΟΣ. Straße 😀 😀 😀 😀 é 漢字かな交じり文",
    "line\r\nline\r\n\n\nline\n",
    "12345 !!! ...",
]


def generate_words(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ko ri mu te sa lin dor ve qua",
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    edited = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return edited


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def make_docs_with_invalid_ids(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with duplicate rows (ID 1), conflicting texts (ID 2: empty, ``text``, null) and a null ID."""
    rows = [(1, text), (1, text), (2, ""), (2, text), (2, None), (None, text)]
    return create_local_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one whose name contains a dot."""
    return df.withColumns({name: lit("other") for name in (*names, "odd.name")})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
