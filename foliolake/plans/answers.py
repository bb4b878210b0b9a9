"""Jobs that call chat models. Replies are persisted immediately to avoid duplicate model calls."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, lit

from foliolake.models.signatures import ChatModel, Embedder
from foliolake.operators.answering import (
    RecordedReplies,
    answer_questions,
    answer_with_figures,
    hybrid_query,
)
from foliolake.operators.judging import (
    summarize_evaluation,
    judge_answers,
    build_cases_from_log,
    parse_verdicts,
)
from foliolake.operators.portfolio import sector_drilldown
from foliolake.operators.ranking import add_running_totals
from foliolake.operators.retrieval import TOP_K
from foliolake.runtime import in_parallel, create_local_df, materialize
from foliolake.sources import tables
from foliolake.sources.lakehouse import Lakehouse

VERDICT_COLUMNS = ("parsed", "relevance", "correctness", "rationale", "error")


class SectorRequest(NamedTuple):
    """A question, plus the sector to report metrics for if the question does not name it."""

    question: str
    sector: str | None = None


def run_answering(
    lake: Lakehouse,
    questions: DataFrame,
    index: DataFrame,
    generator: ChatModel,
    embedder: Embedder | None = None,
    k: int = TOP_K,
    eps: float = 0.0,
) -> DataFrame:
    """Answer each question from its top ``k`` passages and overwrite the stored answers, sources and passages."""
    answers = answer_questions(questions, index, generator, embedder, k, eps)
    return lake.write(tables.ANSWERS, answers, {"failed": count("error")})


def _log_run(lake: Lakehouse, verdicts: DataFrame, k: int) -> None:
    """Append a run's answers and raw replies to the judge log with new IDs, then its mean scores to the runs table."""
    last_run_id = last_reply_id = 0
    if lake.exists(tables.JUDGE_LOG):
        max_id_exprs = (
            coalesce(F.max(name), lit(0)) for name in ("eval_run_id", "reply_id")
        )
        last_run_id, last_reply_id = (
            lake.read(tables.JUDGE_LOG).agg(*max_id_exprs).first()
        )
    run_id = lit(last_run_id + 1).cast("bigint").alias("eval_run_id")
    numbered = add_running_totals(
        verdicts.select("question_id", "answer", "reply"),
        ["question_id"],
        {"place": lit(1)},
    )
    reply_id = (col("place") + last_reply_id).alias("reply_id")
    replied_at = current_timestamp().alias("replied_at")
    graded_text = col("answer").alias("graded_text")
    lake.append(
        tables.JUDGE_LOG,
        numbered.select(
            reply_id, run_id, "question_id", replied_at, graded_text, "reply"
        ),
    )
    lake.append(
        tables.GRADING_RUNS,
        summarize_evaluation(verdicts).select(run_id, lit(k).alias("k"), "*"),
    )


def evaluate_answers(
    lake: Lakehouse,
    golden_set: DataFrame,
    index: DataFrame,
    generator: ChatModel,
    judge: ChatModel | RecordedReplies,
    embedder: Embedder | None = None,
    k: int = TOP_K,
    eps: float = 0.0,
) -> DataFrame:
    """Answer the golden questions, grade those with a reference answer, and overwrite the grades and mean scores.

    If an answering or grading call fails, the row is kept with null scores and the error. The run is also
    appended to the judge log and the runs table for comparison with earlier runs.
    """
    answers = run_answering(lake, golden_set, index, generator, embedder, k, eps)
    gradable = answers.filter("outcome = 'answered' AND reference IS NOT NULL")
    cases = gradable.selectExpr(
        "question_id", "question", "reference", "answer", "sources", "error AS earlier"
    )
    verdicts = materialize(
        parse_verdicts(judge_answers(cases, judge)).withColumn(
            "error", coalesce("earlier", "error")
        )
    )
    grades = verdicts.select("question_id", "question", *VERDICT_COLUMNS, "sources")
    write_jobs = [
        lambda: lake.write(tables.ANSWER_GRADES, grades),
        lambda: lake.write(tables.ANSWER_GRADE_MEANS, summarize_evaluation(verdicts)),
        lambda: _log_run(lake, verdicts, k),
    ]
    return in_parallel(lake.spark, write_jobs)[0]


def regrade_logged_answers(
    lake: Lakehouse, replies: DataFrame, golden_set: DataFrame, judge: ChatModel
) -> DataFrame:
    """Regrade all logged answers from past runs with ``judge`` and overwrite the stored verdicts."""
    verdicts = parse_verdicts(
        judge_answers(build_cases_from_log(replies, golden_set), judge)
    )
    regraded = verdicts.select("reply_id", "question_id", *VERDICT_COLUMNS)
    return lake.write(tables.REGRADED_ANSWERS, regraded, {"failed": count("error")})


def build_sector_briefings(
    lake: Lakehouse,
    features: DataFrame,
    questions: DataFrame,
    index: DataFrame,
    generator: ChatModel,
    embedder: Embedder | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Overwrite the metrics by sector and region, and the briefings that combine them with a narrative answer."""

    def write_briefings() -> DataFrame:
        return lake.write(
            tables.SECTOR_BRIEFINGS,
            hybrid_query(features, questions, index, generator, embedder, k),
        )

    def write_drilldown() -> DataFrame:
        return lake.write(tables.SECTOR_DRILLDOWN, sector_drilldown(features))

    return in_parallel(lake.spark, [write_briefings, write_drilldown])[0]


def answer_sector_requests(
    lake: Lakehouse,
    requests: DataFrame | SectorRequest,
    features: DataFrame,
    index: DataFrame,
    generator: ChatModel,
    embedder: Embedder | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Answer each request (a ``question`` and a nullable ``sector``) and store it with that sector's metrics.

    Makes one model call per answered request and none for other sectors. The metrics are kept if the call fails.
    A single ``SectorRequest`` has no embedding, so it requires an ``embedder``.
    """
    if isinstance(requests, SectorRequest):
        requests = create_local_df(
            lake.spark,
            [(1, *requests)],
            "question_id bigint, question string, sector string",
        )
    answers = run_answering(lake, requests, index, generator, embedder, k)
    responses = answers.select(
        "question_id", "question", "sector", "outcome", "sources", "answer", "error"
    )
    return lake.write(tables.SECTOR_ANSWERS, answer_with_figures(responses, features))
