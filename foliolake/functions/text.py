"""Helpers for whitespace, sliding character windows and templates. Lengths are measured in code points."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import Formatter, ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Matches one or more Unicode whitespace characters or separators U+001C to U+001F.
WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]+"


def collapse_whitespace(text: Column) -> Column:
    """Replace consecutive whitespace with a single space and trim both ends."""
    return trim(regexp_replace(text, WHITESPACE_PATTERN, " "))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def window_step(size: int, overlap: int) -> int:
    """Return the stride between consecutive windows."""
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap must be at least 0 and below the size, not {overlap} of {size}"
        )
    return size - overlap


def character_windows(text: Column, size: int, overlap: int) -> Column:
    """Split ``text`` into sliding windows of ``size`` characters overlapping by ``overlap``, including partial ones.

    Runs in a single regex scan: a lookahead captures each window and the match then advances by one stride.
    ``substring`` would rescan from the start of the text for every window, taking quadratic time.
    """
    pattern = f"(?s)(?=(.{{1,{size}}}+)).{{1,{window_step(size, overlap)}}}+"
    return regexp_extract_all(text, lit(pattern), 1)


def fill_template(template: str) -> Column:
    """Replace the ``{name}`` placeholders in ``template`` with column values, which are inserted literally."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(col(name))
    return concat(*parts)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def array_literal(values: Sequence[str]) -> Column:
    """Build a constant string array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
