"""Validation and parsing for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    from_json,
    lit,
    size,
    when,
)

from foliolake.functions.json_text import STRICT_JSON

EMBEDDING_WIDTH = 1024
# Matches a bracketed list containing only numeric characters, commas and whitespace.
NUMBER_LIST_PATTERN = r"\A\s*\[[-+0-9.eE,\s]*+\]\s*\z"


def is_finite(vector: Column) -> Column:
    """Return whether ``vector`` is non-null and contains no null, NaN or infinite values."""
    # array_contains returns null instead of false for an array with a null element.
    has_no_nan_or_null = ~array_contains(vector, lit(math.nan).cast("float"))
    is_bounded = (size(vector) == 0) | (
        (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    )
    return coalesce(has_no_nan_or_null & is_bounded, lit(False))


def vector_state(vector: Column, dim: int = EMBEDDING_WIDTH) -> Column:
    """Return the first matching status: ``missing``, ``not_finite``, ``zero``, ``wrong_width`` or ``ok``."""
    all_zero = (size(vector) == 0) | (
        (array_max(vector) == 0) & (array_min(vector) == 0)
    )
    return (
        when(vector.isNull(), "missing")
        .when(~is_finite(vector), "not_finite")
        .when(all_zero, "zero")
        .when(size(vector) != dim, "wrong_width")
        .otherwise("ok")
    )


def is_searchable(
    vector: Column, dim: int = EMBEDDING_WIDTH, keep_zero: bool = False
) -> Column:
    """Return whether ``vector`` has ``dim`` finite values. Zero vectors are rejected unless ``keep_zero`` is set."""
    if keep_zero:
        return is_finite(vector) & (size(vector) == dim)
    return vector_state(vector, dim) == "ok"


def parse_number_list(text: Column) -> Column:
    """Parse text such as ``[0.5, -1.25]`` as 32-bit floats. Return null unless it is one complete numeric array."""
    return from_json(
        when(text.rlike(NUMBER_LIST_PATTERN), text), "array<float>", STRICT_JSON
    )
