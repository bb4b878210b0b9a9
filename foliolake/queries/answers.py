"""Queries that answer questions and grade the answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foliolake.models import prompts
from foliolake.models.configured import configured_chat
from foliolake.models.standins import (
    echo_context,
    hashed_term_counts,
    repeat_context,
    word_overlap_judge,
)
from foliolake.operators import judging
from foliolake.operators.answering import (
    RecordedReplies,
    build_context,
    build_prompts,
    sector_questions,
)
from foliolake.operators.evidence import check_citations
from foliolake.operators.retrieval import filter_non_blank_questions, retrieve_top_k
from foliolake.plans.answers import (
    answer_sector_requests,
    build_sector_briefings,
    evaluate_answers,
    regrade_logged_answers,
    run_answering,
)
from foliolake.plans.indexing import reembed_index
from foliolake.queries.ingest import IS_JSON_OBJECT_SQL
from foliolake.queries.portfolio import (
    LOWEST_REGION_PER_SECTOR_SQL,
    SECTOR_REGION_DRILLDOWN_SQL,
)
from foliolake.queries.projects import PROJECT_FEATURES_BUILD_SQL, feature_rows
from foliolake.queries.search import RETRIEVE_TOP_CHUNKS_SQL, SEARCH_INPUTS_SQL
from foliolake.runtime import repartition_if_small
from foliolake.sources import tables
from foliolake.sources.inputs import read_input
from foliolake.sources.lakehouse import Lakehouse


def _read_questions_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "golden_questions"), read_input(
        spark, data_dir, "chunk_vectors"
    )


def _read_replies_and_questions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "judge_replies"), read_input(
        spark, data_dir, "golden_questions"
    )


CONTEXTS_SQL = rf"""
SELECT question_id, list(chunk_id ORDER BY rank) AS chunk_ids,
       list_sort(list_distinct(list(hit.project_id))) AS sources,
       string_agg('[Project ' || coalesce(hit.project_id, 'unknown') || e']\n' || text, e'\n\n---\n\n' ORDER BY rank)
           AS context
FROM ({RETRIEVE_TOP_CHUNKS_SQL}) hit JOIN chunk_vectors USING (chunk_id) GROUP BY question_id"""

ANSWER_PROMPT_BUILD_SQL = rf"""
SELECT question_id, context, sources,
       '{prompts.ANSWER_INSTRUCTION}' || e'\n\nContext:\n' || context || e'\n\nQuestion: ' || question AS prompt
FROM ({CONTEXTS_SQL}) JOIN golden_questions USING (question_id)"""


def answer_prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's context and prompt from its retrieved chunks, and list the source projects."""
    questions, index = _read_questions_and_index(spark, data_dir)
    contexts = build_context(
        retrieve_top_k(filter_non_blank_questions(questions), index, with_text=True)
    )
    return build_prompts(contexts.join(questions, "question_id")).select(
        "question_id", "context", "sources", "prompt"
    )


BATCH_QUESTION_ANSWERING_SQL = rf"""
SELECT question_id, outcome, coalesce(chunk_ids, []) AS chunk_ids, coalesce(sources, []) AS sources,
       if(outcome = 'answered', left(coalesce(context, ''), 200), NULL) AS answer
FROM (
    WITH {SEARCH_INPUTS_SQL}
    SELECT question_id, CASE WHEN question_id IN (SELECT question_id FROM questions WHERE norm > 0) THEN 'answered'
                             WHEN regexp_matches(question, '[^\s\pZ\x0B\x85]') THEN 'no_vector'
                             ELSE 'blank' END AS outcome
    FROM golden_questions
) LEFT JOIN ({CONTEXTS_SQL}) USING (question_id)"""


def batch_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question from its top five chunks with the stub chat model, and write the answers."""
    answers = run_answering(
        Lakehouse.scratch(spark),
        *_read_questions_and_index(spark, data_dir),
        echo_context,
    )
    return answers.select("question_id", "outcome", "chunk_ids", "sources", "answer")


def hosted_answer_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with the configured chat service; the ``model`` column identifies the model used."""
    chat = configured_chat(spark, offline=True)
    answers = run_answering(
        Lakehouse.scratch(spark), *_read_questions_and_index(spark, data_dir), chat
    )
    result = answers.select(
        "question_id", "question", "outcome", "sources", "answer", "error"
    )
    return result.withColumn("model", lit(chat.name))


SECTOR_HYBRID_BRIEFING_SQL = f"""
SELECT s.*, low.region AS lowest_region, low.completion_rate_pct AS lowest_rate_pct, question_id,
       coalesce(sources, []) AS sources, answer
FROM (SELECT primary_sector, count(nullif(region, 'Unknown')) AS n_projects,
             count(DISTINCT nullif(region, 'Unknown')) AS n_regions FROM ({PROJECT_FEATURES_BUILD_SQL}) GROUP BY ALL) s
LEFT JOIN ({LOWEST_REGION_PER_SECTOR_SQL}) low USING (primary_sector)
LEFT JOIN (SELECT sector, min(question_id) AS question_id FROM golden_questions GROUP BY ALL) ON sector = primary_sector
LEFT JOIN ({BATCH_QUESTION_ANSWERING_SQL}) USING (question_id)"""


def sector_hybrid_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's completion metrics with the answer to its golden question."""
    features = feature_rows(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    return build_sector_briefings(
        lake, features, *_read_questions_and_index(spark, data_dir), echo_context
    ).drop("error")


def templated_sector_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sector's briefing by embedding a question templated from its name instead of a curated one."""
    features = feature_rows(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    index = reembed_index(
        lake, read_input(spark, data_dir, "chunk_vectors"), hashed_term_counts
    )
    briefings = build_sector_briefings(
        lake,
        features,
        sector_questions(features),
        index,
        echo_context,
        hashed_term_counts,
    )
    return briefings.drop("question_id", "error")


JUDGE_PROMPT_BUILD_SQL = rf"""
SELECT reply_id, question_id,
       'Question: ' || question || e'\nReference answer (ground truth): ' || reference
           || e'\nSystem answer: ' || graded_text AS case_text,
       '{prompts.JUDGE_PROMPT_PREFIX}' || case_text || '{prompts.JUDGE_PROMPT_SUFFIX}' AS prompt
FROM judge_replies JOIN golden_questions USING (question_id) WHERE case_text IS NOT NULL"""


def judge_prompt_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the grading prompt for each logged answer, so that another judge can grade past runs."""
    cases = judging.build_cases_from_log(*_read_replies_and_questions(spark, data_dir))
    return judging.build_judge_prompts(cases).select(
        "reply_id", "question_id", "case_text", "prompt"
    )


def hosted_answer_judging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each logged answer with the configured judge; the ``model`` column identifies the model used."""
    judge = configured_chat(spark, "judge", offline=True)
    verdicts = regrade_logged_answers(
        Lakehouse.scratch(spark), *_read_replies_and_questions(spark, data_dir), judge
    )
    return verdicts.withColumn("model", lit(judge.name))


JUDGE_VERDICT_PARSE_SQL = rf"""
WITH spans AS (
    SELECT *, {IS_JSON_OBJECT_SQL.format(text="span")} AS parsed
    FROM (SELECT reply_id, reply, regexp_extract(reply, '(?s)[{{].*[}}]') AS span FROM judge_replies)
), members AS (
    SELECT reply_id, m.key, if(m.type = 'VARCHAR', m.value ->> '$', NULL) AS text,
           try_cast(regexp_extract(m.value ->> '$', '^-?[0-9]+$') AS BIGINT) AS number
    FROM spans, json_each(if(parsed, span, NULL)) m
    QUALIFY row_number() OVER (PARTITION BY reply_id, m.key ORDER BY m.id DESC) = 1
)
SELECT reply_id, parsed, max(number) FILTER (key = 'relevance') AS relevance,
       max(number) FILTER (key = 'correctness') AS correctness,
       if(parsed, max(text) FILTER (key = 'rationale'), left(reply, 100)) AS rationale
FROM spans LEFT JOIN members USING (reply_id) GROUP BY reply_id, parsed, reply"""


def judge_verdict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the scores and rationale from each free-text judge reply, tolerating malformed replies."""
    verdicts = judging.parse_verdicts(
        repartition_if_small(read_input(spark, data_dir, "judge_replies"))
    )
    return verdicts.select(
        "reply_id", "parsed", "relevance", "correctness", "rationale"
    )


ANSWER_EVALUATION_RUN_SQL = f"""
SELECT question_id, question, relevance, correctness, rationale, sources
FROM ({BATCH_QUESTION_ANSWERING_SQL}) JOIN golden_questions USING (question_id)
LEFT JOIN (SELECT question_id, arg_max(reply_id, (replied_at, reply_id)) AS reply_id FROM judge_replies GROUP BY ALL)
    USING (question_id)
LEFT JOIN ({JUDGE_VERDICT_PARSE_SQL}) USING (reply_id)
WHERE outcome = 'answered' AND reference IS NOT NULL"""


def answer_evaluation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the golden questions, grade them by replaying the judge's logged replies, and write the grades."""
    judge = RecordedReplies(read_input(spark, data_dir, "judge_replies"))
    grades = evaluate_answers(
        Lakehouse.scratch(spark),
        *_read_questions_and_index(spark, data_dir),
        echo_context,
        judge,
    )
    return grades.drop("parsed", "error")


FINAL_VERDICTS_SQL = f"""
SELECT * FROM judge_replies JOIN ({JUDGE_VERDICT_PARSE_SQL}) USING (reply_id)
QUALIFY row_number() OVER (PARTITION BY eval_run_id, question_id ORDER BY replied_at DESC, reply_id DESC) = 1"""

EVALUATION_SUMMARY_SQL = f"""
SELECT eval_run_id, count(*) AS n_questions, count(*) FILTER (NOT parsed) AS n_unparsed,
       avg(relevance) AS mean_relevance, avg(correctness) AS mean_correctness
FROM ({FINAL_VERDICTS_SQL}) GROUP BY ALL"""


def evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean relevance, mean correctness and question count for each past evaluation run."""
    verdicts = judging.get_latest_verdicts(read_input(spark, data_dir, "judge_replies"))
    return judging.summarize_evaluation(verdicts, ["eval_run_id"])


WEAKEST_QUESTIONS_SQL = f"""
SELECT *, (row_number() OVER (ORDER BY mean_correctness NULLS LAST, question_id))::INT AS rank FROM (
    SELECT question_id, question, count(correctness) AS n_scores, count(*) FILTER (correctness <= 2) AS n_low,
           avg(correctness) AS mean_correctness
    FROM golden_questions LEFT JOIN ({FINAL_VERDICTS_SQL}) USING (question_id) GROUP BY ALL)"""


def weakest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the golden questions by mean correctness across all runs to find those that consistently fail."""
    replies, golden = _read_replies_and_questions(spark, data_dir)
    return judging.rank_questions_by_correctness(
        judging.get_latest_verdicts(replies), golden
    )


ANSWER_CITATION_CHECK_SQL = """
WITH citations AS (
    SELECT DISTINCT reply_id, word, EXISTS (FROM chunk_vectors WHERE project_id = word) AS indexed
    FROM (SELECT reply_id, unnest(regexp_extract_all(graded_text, '[A-Za-z0-9]+')) AS word FROM judge_replies)
    WHERE regexp_full_match(word, 'P[0-9]{6,}')
)
SELECT reply_id, coalesce(list(word ORDER BY word) FILTER (word IS NOT NULL), []) AS cited,
       coalesce(list(word ORDER BY word) FILTER (NOT indexed), []) AS unsupported,
       CASE WHEN graded_text IS NULL THEN 'no_answer' WHEN count(word) = 0 THEN 'uncited'
            WHEN bool_and(indexed) THEN 'supported' ELSE 'unsupported' END AS verdict
FROM judge_replies LEFT JOIN citations USING (reply_id) GROUP BY reply_id, graded_text"""


def answer_citation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each logged answer cites project ids, and whether those ids exist in the index."""
    replies = read_input(spark, data_dir, "judge_replies")
    index = read_input(spark, data_dir, "chunk_vectors")
    return check_citations(replies, index, key="reply_id", column="graded_text")


def answer_evaluation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append evaluation runs with k=5 and k=10 to the judge log, and compare each grade with its historical mean."""
    lake, (golden, index) = Lakehouse.scratch(spark), _read_questions_and_index(
        spark, data_dir
    )
    lake.append(tables.JUDGE_LOG, read_input(spark, data_dir, "judge_replies"))
    for k in (5, 10):
        evaluate_answers(lake, golden, index, repeat_context, word_overlap_judge, k=k)
    verdicts = judging.get_latest_verdicts(lake.read(tables.JUDGE_LOG))
    history = judging.rank_questions_by_correctness(verdicts, golden).selectExpr(
        "question_id", "n_scores", "mean_correctness AS history_correctness"
    )
    comparison = verdicts.join(lake.read(tables.GRADING_RUNS), "eval_run_id").join(
        history, "question_id"
    )
    metric_cols = [
        "n_questions",
        "mean_relevance",
        "mean_correctness",
        "n_scores",
        "history_correctness",
    ]
    return comparison.select(
        "k", "question_id", "relevance", "correctness", *metric_cols
    )


LOWER_ASCII_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
HYBRID_QUESTION_ANSWERING_SQL = f"""
WITH figures AS (
    SELECT d.*, d.region = lowest.region AS is_lowest
    FROM ({SECTOR_REGION_DRILLDOWN_SQL}) d JOIN ({LOWEST_REGION_PER_SECTOR_SQL}) lowest USING (primary_sector)
), named AS (
    SELECT question_id, first(primary_sector ORDER BY size DESC, primary_sector) AS named
    FROM golden_questions, (SELECT primary_sector, sum(n_projects) AS size FROM figures GROUP BY ALL)
    WHERE primary_sector NOT IN ('', 'Unknown')
      AND contains({LOWER_ASCII_SQL.format("question")}, {LOWER_ASCII_SQL.format("primary_sector")})
    GROUP BY question_id
)
SELECT question_id, region, coalesce(sector, named) AS sector, n_projects, completion_rate_pct, avg_commitment_musd,
       is_lowest, outcome, sources, answer
FROM golden_questions JOIN ({BATCH_QUESTION_ANSWERING_SQL}) USING (question_id) LEFT JOIN named USING (question_id)
LEFT JOIN figures ON primary_sector = coalesce(sector, named)"""


def hybrid_question_answering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question and join the regional metrics for the single sector it refers to."""
    (requests, index), features = _read_questions_and_index(
        spark, data_dir
    ), feature_rows(spark, data_dir)
    answers = answer_sector_requests(
        Lakehouse.scratch(spark), requests, features, index, echo_context
    )
    metric_cols = [
        "n_projects",
        "completion_rate_pct",
        "avg_commitment_musd",
        "is_lowest",
    ]
    return answers.select(
        "question_id", "region", "sector", *metric_cols, "outcome", "sources", "answer"
    )
