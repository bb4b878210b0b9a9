"""Small training datasets for bootstrapping the PII tagger when no labelled data is available."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from string import ascii_lowercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, length, split, xxhash64

from foliolake.llm.corpus import (
    Columns,
    annotate,
    bounded_sample,
    join_by_id,
    sanitize_text,
)
from foliolake.llm.pii import SPAN_TYPE
from foliolake.llm.pii_patterns import pattern_spans
from foliolake.runtime import create_local_df

# Templates for each PII kind: # is a digit, ~ a lowercase word, ^ a capitalised word and * an uppercase word.
# Values are randomly generated and do not describe real people.
PII_FORMATS = {
    "email": [
        "~@~.com",
        "~.##@~#.~.org",
        "~ [at] ~ [dot] com",
        "~.~ (at) ~.org",
        "~[at]~.net",
        "~ AT ~ DOT com",
    ],
    "phone": [
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+# (###) ###-####",
        "+## ## #### ####",
    ],
    "national_id": ["###-##-####"],
    "name": ["Mr. ^ ^", "Mrs. ^ ^", "Ms. ^", "Dr. ^ ^", "Dr. ^", "Prof. ^ ^"],
    "address": [
        "## ^ Street",
        "### ^ Avenue",
        "#### ^ ^ Road",
        "# ^ Lane",
        "### ^ Street",
        "## ^ Road",
    ],
}
# Templates for text that resembles PII but is not, such as numbers and capitalised words.
HARD_NEGATIVE_FORMATS = [
    *(
        "####-##-##",
        "##/##/####",
        "##:##",
        "####",
        "###",
        "##",
        "#",
        "#.#",
        "#.##.#",
        "###-###",
        "####-####",
    ),
    *(
        "$#,###.##",
        "##%",
        "########",
        "############",
        "################",
        "ISBN ###-#-##-######-#",
        "9##.9##.#.##",
    ),
    *(
        "^ ^",
        "^ ^ ^",
        "~. ^ ^",
        "^. ^",
        "^. ^ ^",
        "## ^ ~",
        "### ^ ^",
        "Version #.#",
        "@~",
        "https://~.com/~",
    ),
    *(
        " ".join([template] * 16)
        for template in (
            "^",
            "^.",
            "~",
            "~,",
            "*",
            "*!",
            "##",
            "####",
            "^ |",
            "at",
            "At",
        )
    ),
    *(
        "~ at ~",
        "~ at ~.",
        "* AT * *",
        "^. At ^",
        "~. At ~",
        "~ at at ~",
        "AT AT AT",
        "~ dot ~",
        "~ street",
        "~ road.",
    ),
    *(
        '~ = "#~##~#~###~"',
        '~ = "~##~#~#"',
        "(~ ~)",
        "[#]",
        "~-~",
        "*-* #.#",
        "~ (~) ~",
    ),
    *(
        "~.~",
        "^.~",
        "~.^",
        "~,~",
        "~.~ ~.~",
        "~.~.~",
        "www.~.org",
        "~.com",
        "~_~",
        "~/~",
        "~'~",
        "~.##",
        "~#",
    ),
]
PII_HINT_PATTERN = r"[0-9]|\b(Mrs?|Ms|Dr|Prof)\.|(?i)[\[(]at[\])]|\bdot\b"
# Context added before and after both PII values and hard negatives.
CONTEXT_PREFIXES = [
    "",
    "~ ",
    "~ ",
    "~ ",
    "^ ",
    "~, ",
    "~: ",
    "~. ",
    "^. ",
    "at ",
    "* ",
    "| ",
]
CONTEXT_SUFFIXES = [
    "",
    " ~",
    " ~ ~",
    " ~ ^",
    " ~. ^",
    ", ~ ~",
    ". ^ ~",
    ". ^.",
    ".",
    " at ##",
    " ~ ###",
    "! *!",
    " | ~",
]
LINES_PER_FORMAT, LINES_PER_LOOKALIKE = 50, 20


def _fill_placeholders(template: str, rng: random.Random) -> str:
    def generate_value(placeholder: re.Match) -> str:
        word = "".join(rng.choices(ascii_lowercase, k=rng.randint(1, 8)))
        return {
            "#": rng.choice(digits),
            "~": word,
            "^": word.title(),
            "*": word.upper(),
        }[placeholder[0]]

    return re.sub("[#~^*]", generate_value, template)


def _generate_synthetic_rows(rng: random.Random) -> Iterator[tuple[str, list[dict]]]:
    for kind, templates in [*PII_FORMATS.items(), (None, HARD_NEGATIVE_FORMATS)]:
        for template in templates:
            for _ in range(LINES_PER_FORMAT if kind else LINES_PER_LOOKALIKE):
                parts = (
                    "".join(rng.choices(CONTEXT_PREFIXES, k=2)),
                    template,
                    rng.choice(CONTEXT_SUFFIXES),
                )
                prefix, value, suffix = (
                    _fill_placeholders(part, rng) for part in parts
                )
                spans = (
                    [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
                    if kind
                    else []
                )
                yield prefix + value + suffix, spans


def synthetic_examples(spark: SparkSession, seed: int = 0) -> DataFrame:
    """Generate about two thousand labelled lines covering common PII formats and hard negatives."""
    return create_local_df(
        spark,
        _generate_synthetic_rows(random.Random(seed)),
        f"text string, spans {SPAN_TYPE}",
    )


def corpus_examples(
    docs: DataFrame, max_lines: int = 300, max_line_chars: int = 400
) -> DataFrame:
    """Sample up to ``max_lines`` short lines, labelled by pattern matching, so the tagger learns the corpus vocabulary.

    Lines with a digit, a personal title or an obfuscated email are skipped, as they may contain PII the patterns miss.
    """

    def label_lines(lines: pa.Array) -> Columns:
        return {"spans": [list(pattern_spans(line)) for line in lines.to_pylist()]}

    sampled_ids = bounded_sample(docs.select("doc_id").dropna(), max_lines, "doc_id")
    lines = join_by_id(docs, sampled_ids, "semi").select(
        explode(split(sanitize_text(), "\n")).alias("text")
    )
    eligible_lines = lines.filter(
        length("text").between(1, max_line_chars) & ~col("text").rlike(PII_HINT_PATTERN)
    )
    return annotate(
        eligible_lines.orderBy(xxhash64("text")).limit(max_lines),
        label_lines,
        f"spans {SPAN_TYPE}",
    )


def default_examples(docs: DataFrame) -> DataFrame:
    """Return the union of the synthetic examples and examples sampled from the corpus."""
    return synthetic_examples(docs.sparkSession).union(corpus_examples(docs))
