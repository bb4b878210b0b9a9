"""Grade answers with an LLM judge and parse its verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    from_json,
    lit,
    regexp_extract,
    row_number,
    substring,
    when,
)

from foliolake.functions.json_text import is_json_object, string_value
from foliolake.functions.numbers import parse_integer
from foliolake.functions.text import fill_template
from foliolake.models.prompts import (
    CASE_TEMPLATE,
    JUDGE_PROMPT_SUFFIX,
    JUDGE_PROMPT_PREFIX,
)
from foliolake.models.signatures import ChatModel
from foliolake.operators.answering import RecordedReplies, generate_text
from foliolake.operators.joins import lookup_join
from foliolake.operators.ranking import deduplicate

JUDGE_MAX_TOKENS = 200
# Captures from a reply's first opening brace to its last closing brace, across lines.
VERDICT_JSON_PATTERN = r"(?s)\A[^{]*+(\{.*\})"
# Number of leading characters of an unparseable reply to use as its rationale.
UNPARSED_EXCERPT_LENGTH = 100
LOW_SCORE_THRESHOLD = 2


def build_cases_from_log(replies: DataFrame, golden_set: DataFrame) -> DataFrame:
    """Join each logged ``answer`` to its question and reference answer for regrading."""
    answers = replies.selectExpr(
        "reply_id", "question_id", "graded_text AS answer"
    ).dropna()
    cases = golden_set.select("question_id", "question", "reference").dropna()
    return lookup_join(
        answers, cases, ["question_id"], spread_by="reply_id", how="inner"
    )


def build_judge_prompts(cases: DataFrame) -> DataFrame:
    """Render ``case_text`` from ``question``, ``reference`` and ``answer``, and wrap it in the judge ``prompt``."""
    with_case_text = cases.withColumn("case_text", fill_template(CASE_TEMPLATE))
    return with_case_text.withColumn(
        "prompt",
        concat(lit(JUDGE_PROMPT_PREFIX), "case_text", lit(JUDGE_PROMPT_SUFFIX)),
    )


def judge_answers(
    cases: DataFrame,
    judge: ChatModel | RecordedReplies,
    max_tokens: int = JUDGE_MAX_TOKENS,
) -> DataFrame:
    """Add the judge's raw ``reply`` to each case, or an ``error`` if the call fails."""
    return generate_text(
        build_judge_prompts(cases).drop("case_text"), judge, max_tokens, output="reply"
    )


def parse_verdicts(df: DataFrame, column: str = "reply") -> DataFrame:
    """Add ``parsed``, ``relevance``, ``correctness`` and ``rationale`` from the JSON object in a free-text reply.

    Scores must be integers, optionally quoted, and are not range-checked. A reply without exactly one valid
    object gets null scores, and its leading characters are used as the rationale.
    """
    is_parsed = col("parsed")
    verdict = col("_verdict")
    verdict_struct = from_json(
        when(is_parsed, col("_span")),
        "relevance string, correctness string, rationale variant",
    )
    return (
        df.withColumn("_span", regexp_extract(column, VERDICT_JSON_PATTERN, 1))
        .withColumn("parsed", is_json_object(col("_span")))
        .withColumn("_verdict", verdict_struct)
        .withColumns(
            {
                "relevance": parse_integer(verdict["relevance"]),
                "correctness": parse_integer(verdict["correctness"]),
                "rationale": when(
                    is_parsed, string_value(verdict["rationale"])
                ).otherwise(substring(column, 1, UNPARSED_EXCERPT_LENGTH)),
            }
        )
        .drop("_span", "_verdict")
    )


def get_latest_verdicts(replies: DataFrame) -> DataFrame:
    """Parse the latest reply per evaluation run and question, so retries are not double-counted."""
    return parse_verdicts(
        deduplicate(
            replies,
            ["eval_run_id", "question_id"],
            [desc("replied_at"), desc("reply_id")],
        )
    )


def summarize_evaluation(results: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count questions and unparsed replies, and compute mean scores, ignoring nulls."""
    return results.groupBy(*group_by).agg(
        count("*").alias("n_questions"),
        count_if(~col("parsed")).alias("n_unparsed"),
        avg("relevance").alias("mean_relevance"),
        avg("correctness").alias("mean_correctness"),
    )


def rank_questions_by_correctness(
    verdicts: DataFrame, golden_set: DataFrame
) -> DataFrame:
    """Rank the golden questions by mean correctness, lowest first.

    The unpartitioned window covers only the manually curated golden set.
    """
    scores = verdicts.groupBy("question_id").agg(
        count("correctness").alias("n_scores"),
        count_if(col("correctness") <= LOW_SCORE_THRESHOLD).alias("n_low"),
        avg("correctness").alias("mean_correctness"),
    )
    rank = row_number().over(
        Window.orderBy(asc_nulls_last("mean_correctness"), "question_id")
    )
    scored_questions = golden_set.select("question_id", "question").join(
        scores, "question_id", "left"
    )
    return scored_questions.fillna({"n_scores": 0, "n_low": 0}).withColumn("rank", rank)
