from __future__ import annotations

import json
import math
import random
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, to_json

from foliolake.functions import dates, json_text, numbers, text, vectors
from foliolake.runtime import create_local_df
from tests.support import at, collect_tuples


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_tuples(df.select(function(col("value"))))]


def check(spark, function, expected, data_type="string"):
    assert (
        dict(
            zip(
                expected,
                apply_column_function(spark, function, expected, data_type),
                strict=True,
            )
        )
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid_dates = {
        "2031-04-09T00:00:00Z": date(2031, 4, 9),
        "2032-02-29T23:59:59Z": date(2032, 2, 29),
        "4/9/2031 12:00:00 AM": date(2031, 4, 9),
        "04/09/2031 05:00:00 PM": date(2031, 4, 9),
        "1/2/0001 1:00:00 AM": date(1, 1, 2),
    }
    invalid_dates = [
        "2/30/2021 12:00:00 AM",
        "13/1/2021 1:00:00 AM",
        "2031-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    invalid_times = [
        "2031-04-09T24:00:00Z",
        "2031-04-09T10:60:00Z",
        "4/9/2031 13:00:00 PM",
        "4/9/2031 0:00:00 AM",
    ]
    malformed = [
        "2031-04-09",
        " 2031-04-09T00:00:00Z",
        "2031-04-09T00:00:00Z\n",
        "4/9/31 1:00:00 AM",
        "TBD",
        "",
        None,
    ]
    check(
        spark,
        dates.parse_date,
        valid_dates | dict.fromkeys(invalid_dates + invalid_times + malformed),
    )


def test_date_arithmetic_uses_utc(spark):
    sunday_night = at("2026-06-07T23:59:59.999999")
    monday_morning = at("2026-06-08T00:10:00")
    before_epoch = at("1969-12-31T23:59:59.5")
    check(
        spark,
        dates.utc_date,
        {monday_morning: date(2026, 6, 8), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        spark,
        dates.utc_week_start,
        {sunday_night: date(2026, 6, 1), monday_morning: date(2026, 6, 8)},
        "timestamp",
    )
    check(spark, dates.utc_hour, {monday_morning: at("2026-06-08T00:00")}, "timestamp")
    check(spark, dates.utc_midnight, {date(2040, 1, 2): at("2040-01-02T00:00")}, "date")


def test_parse_amount_accepts_only_plain_decimals_with_optional_commas(spark):
    invalid_amounts = [
        "NaN",
        "Infinity",
        "12.5m",
        "1e3",
        "1.250.000",
        " 5",
        "5\n",
        "+5",
        "5.",
        ".5",
        "5d",
    ]
    invalid_amounts += ["9" * 400, ",", "", None]
    non_ascii_digit = "\N{ARABIC-INDIC DIGIT FIVE}"
    check(
        spark,
        numbers.parse_amount,
        {"1,000": 1000.0, "-1,2,3.50": -123.5, "007": 7.0, non_ascii_digit: None},
    )
    check(spark, numbers.parse_amount, dict.fromkeys(invalid_amounts))


def test_rounds_half_away_from_zero(spark):
    check(
        spark,
        numbers.billions,
        {1.005e9: 1.01, -1.005e9: -1.01, 1_004_999_999.0: 1.0, None: None},
        "double",
    )
    check(
        spark,
        lambda numerator: numbers.percent(numerator, lit(2000)),
        {125: 6.3, 1001: 50.1, 575: 28.8},
        "bigint",
    )


def test_truncate_to_significant_bits_handles_any_magnitude(spark):
    expected = {
        0.0: 0.0,
        15.0: 15.0,
        17.0: 16.0,
        -17.0: -18.0,
        0.1: 0.09375,
        5e-324: 5e-324,
        1.01 * 2.0**900: 2.0**900,
    }
    check(
        spark,
        lambda value: numbers.truncate_to_significant_bits(value, 4),
        expected | {None: None},
        "double",
    )


def test_collapse_whitespace_matches_python_split_and_is_blank_matches_unicode(spark):
    characters = [
        chr(code)
        for code in range(sys.maxunicode + 1)
        if code < 0x3100 or chr(code).isspace()
    ]
    samples = [
        "x".join(characters),
        "".join(characters),
        " \t a \n\n b  ",
        "a\tb",
        " ",
        "",
    ]
    assert apply_column_function(spark, text.collapse_whitespace, samples) == [
        " ".join(sample.split()) for sample in samples
    ]
    is_unicode_space = [
        character.isspace() and character not in "\x1c\x1d\x1e\x1f"
        for character in characters
    ]
    assert apply_column_function(spark, text.is_blank, [*characters, "", None]) == [
        *is_unicode_space,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("size", "overlap"), [(1500, 200), (7, 0), (3, 2), (50_000, 10)]
)
def test_character_windows_count_code_points(spark, size, overlap):
    rng = random.Random(size)
    alphabet = "a \n\N{GRINNING FACE}\N{COMBINING ACUTE ACCENT}"
    samples = [
        "".join(rng.choices(alphabet, k=length))
        for length in (0, 1, 1300, 1301, 1500, 2601, 2 * size)
    ]
    expected = [
        [
            sample[start : start + size]
            for start in range(0, len(sample), size - overlap)
        ]
        for sample in samples
    ]
    assert (
        apply_column_function(
            spark, lambda value: text.character_windows(value, size, overlap), samples
        )
        == expected
    )


@pytest.mark.parametrize(("size", "overlap"), [(200, 200), (200, 300), (200, -1)])
def test_window_step_rejects_invalid_overlap(size, overlap):
    with pytest.raises(ValueError, match="overlap"):
        text.window_step(size, overlap)


def test_fill_template_treats_substituted_values_as_literals(spark):
    check(
        spark,
        lambda _: text.fill_template("{{x}} 5% {value}!"),
        {"{value} %s": "{x} 5% {value} %s!", None: None},
    )


def is_strict_json_object(candidate):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(candidate, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_is_json_object_matches_strict_parser(spark):
    # Synthetic JSON, fuzzed with random edits to produce malformed input.
    valid_json = '{"a": [1, -2.5e3, {"b": null}], "_seal": {"x": 1}, "c": "q\\"}\\u00e9", "a": true}'
    rng = random.Random(1)
    samples = [
        valid_json,
        " {}\n",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},{"_seal":"0"}]',
        "[]",
        "null",
        "7",
        '""',
        "",
    ]
    samples += [
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\n"}',
        "{a: 1}",
        "{/**/}",
        "\f{}",
    ]
    for _ in range(4000):
        position = rng.randrange(len(valid_json) + 1)
        replacement = rng.choice(["", *"{}[],:\"'\\ 0e-"])
        samples.append(
            valid_json[:position]
            + replacement
            + valid_json[position + rng.randrange(3) :]
        )
    check(
        spark,
        json_text.is_json_object,
        {sample: is_strict_json_object(sample) for sample in samples} | {None: False},
    )


def test_parse_object_preserves_values_and_returns_null_for_invalid_input(spark):
    # Synthetic JSON; all samples except the first are intentionally invalid.
    samples = [
        ' {"a": [1, "x"]}\n',
        '{"a": 1} x',
        '{"a": 1},7',
        '{"a": 1}]',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    samples += ['{"a": 1, "a": 2}', '{"a": [1', '{"a": "\n"}', "[{}]", '"{}"', "", None]
    expected = {samples[0]: '{"a":[1,"x"]}'} | dict.fromkeys(samples[1:])
    check(spark, lambda value: to_json(json_text.parse_object(value)), expected)


def test_vector_states(spark):
    cases = [
        (None, "missing"),
        ([1.0, None], "not_finite"),
        ([None], "not_finite"),
        ([math.nan, 1.0], "not_finite"),
        ([1.0, -math.inf, 1.0], "not_finite"),
        ([math.inf, 0.0], "not_finite"),
        ([], "zero"),
        ([0.0, -0.0], "zero"),
        ([1.0], "wrong_width"),
        ([0.0, -1.0], "ok"),
    ]
    samples, expected = map(list, zip(*cases, strict=True))
    assert (
        apply_column_function(
            spark,
            lambda vector: vectors.vector_state(vector, 2),
            samples,
            "array<float>",
        )
        == expected
    )
