"""Tests for question answering and evaluation. All questions, passages, replies and tokens are synthetic."""

from __future__ import annotations

import io
import json
import re
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from foliolake.models.configured import configured_chat
from foliolake.models.hosted import HostedChat, HostedEmbedder
from foliolake.models.standins import echo_context, hashed_term_counts
from foliolake.operators.answering import answer_questions, generate_text
from foliolake.operators.features import build_features
from foliolake.operators.judging import (
    summarize_evaluation,
    get_latest_verdicts,
    parse_verdicts,
)
from foliolake.plans.answers import (
    SectorRequest,
    answer_sector_requests,
    build_sector_briefings,
    evaluate_answers,
    run_answering,
)
from foliolake.queries import answers
from foliolake.runtime import create_local_df
from foliolake.sources import http, tables
from tests.support import (
    assert_same_rows,
    data_dir,
    collect_dicts,
    run_sql,
    make_input_df,
    compute_term_counts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def index(spark):
    passages = [
        ("P2", "roads roads {x} 5%"),
        (None, "roads and bridges and ports"),
        ("P2", "roads"),
        ("P1", "clinics"),
    ]
    rows = [
        {
            "chunk_id": f"c{i}",
            "project_id": project_id,
            "text": text,
            "embedding": compute_term_counts(text),
        }
        for i, (project_id, text) in enumerate(passages)
    ]
    return make_input_df(spark, "chunk_vectors", rows)


def make_golden_questions_df(spark, *questions):
    rows = [
        {
            "question_id": i,
            "question": text,
            "reference": "r",
            "sector": text,
            "embedding": compute_term_counts(text or ""),
        }
        for i, text in enumerate(questions)
    ]
    return make_input_df(spark, "golden_questions", rows)


def moody_model(prompt, max_tokens):
    if prompt.endswith("clinics"):
        raise TimeoutError("no reply")
    return f"{max_tokens}|{prompt}"


def test_prompt_contains_passages_in_rank_order(spark, index):
    [row] = collect_dicts(
        answer_questions(
            make_golden_questions_df(spark, "roads {0} %"), index, moody_model, k=3
        )
    )
    context = "[Project P2]\nroads\n\n---\n\n[Project P2]\nroads roads {x} 5%\n\n---\n\n[Project unknown]\nroads and"
    assert row["answer"].startswith("600|")
    assert row["answer"].endswith(
        f"\n\nContext:\n{context} bridges and ports\n\nQuestion: roads {{0}} %"
    )
    assert (row["chunk_ids"], row["sources"]) == (["c2", "c0", "c1"], ["P2"])


@pytest.mark.parametrize("embedder", [None, hashed_term_counts])
def test_answering_returns_one_outcome_row_per_question(spark, lake, index, embedder):
    questions_df = make_golden_questions_df(
        spark, "roads", "clinics", "?", "\N{NO-BREAK SPACE}\t", None
    )
    answers_df = run_answering(
        lake, questions_df, index, moody_model, embedder, k=1
    ).orderBy("question_id")
    assert collect_tuples(
        answers_df.selectExpr("outcome", "sources", "answer IS NULL", "error")
    ) == [
        ("answered", ["P2"], False, None),
        ("answered", ["P1"], True, "TimeoutError: no reply"),
        ("no_vector", [], True, None),
        ("blank", [], True, None),
        ("blank", [], True, None),
    ]
    assert answers_df.first().passages[0].text == "roads"


def test_model_is_called_once_per_answered_question(spark, lake, index, tmp_path):
    call_log = tmp_path / "calls"

    def counting_model(prompt, max_tokens):
        with call_log.open("a") as log_file:
            log_file.write(f"{max_tokens}\n")
        return "{}"

    evaluate_answers(
        lake,
        make_golden_questions_df(spark, "roads", "roads", ""),
        index,
        counting_model,
        counting_model,
    ).collect()
    assert call_log.read_text().split() == ["600", "600", "200", "200"]


def test_parse_verdicts_handles_valid_and_malformed_replies(spark):
    duplicate_keys_json = '{"relevance": 1, "relevance": -2, "correctness": 3, "correctness": null, "rationale": ["x"]}'
    expected_verdicts = {
        'Sure:\n```json\n{"relevance": 5,\n"correctness": "0", "rationale": "a \\"{b}\\""}\n```': (
            5,
            0,
            'a "{b}"',
        ),
        '{"relevance": 4.0, "correctness": "3.5", "rationale": 7}': (None, None, None),
        duplicate_keys_json: (-2, None, None),
        '{"Relevance": 4, "correctness": 9223372036854775808, "notes": {"relevance": 1}}': (
            None,
            None,
            None,
        ),
        '{"relevance": true, "correctness": " 4", "rationale": ""}': (None, None, ""),
    }
    malformed = [
        "{'relevance': 4}",
        '{"relevance": 4,}',
        '{"relevance": 4} {"relevance": 5}',
        "} {",
        "x" * 150,
        "",
    ]
    replies_df = create_local_df(
        spark,
        [(reply,) for reply in (*expected_verdicts, *malformed, None)],
        "reply string",
    )
    assert collect_tuples(parse_verdicts(replies_df).drop("reply")) == [
        *((True, *verdict) for verdict in expected_verdicts.values()),
        *((False, None, None, reply[:100]) for reply in malformed),
        (False, None, None, None),
    ]


def test_evaluation_continues_after_judge_failures(spark, lake, index):
    def judge(prompt, max_tokens):
        if "Question: ports\n" in prompt:
            raise ConnectionError("down")
        return (
            '{"relevance": 4, "correctness": 2}'
            if "Question: roads\nReference answer" in prompt
            else "no idea"
        )

    grades_df = evaluate_answers(
        lake,
        make_golden_questions_df(spark, "roads", "clinics", "ports", ""),
        index,
        echo_context,
        judge,
    )
    assert collect_tuples(
        grades_df.orderBy("question_id"), "relevance", "rationale", "error"
    ) == [
        (4, None, None),
        (None, "no idea", None),
        (None, None, "ConnectionError: down"),
    ]
    assert collect_tuples(lake.read(tables.ANSWER_GRADE_MEANS)) == [(3, 2, 4.0, 2.0)]


def test_evaluation_counts_timeouts_and_logs_every_run(spark, lake, index):
    for chat in (moody_model, echo_context):
        evaluate_answers(
            lake,
            make_golden_questions_df(spark, "roads", "clinics"),
            index,
            chat,
            lambda *_: '{"relevance": 5}',
        )
        if chat is moody_model:
            grades_df = lake.read(tables.ANSWER_GRADES).orderBy("question_id")
            assert collect_tuples(grades_df, "relevance", "error") == [
                (5, None),
                (None, "TimeoutError: no reply"),
            ]
    log_df = lake.read(tables.JUDGE_LOG)
    expected_runs = [(1, 2, 1, 5.0, None), (2, 2, 0, 5.0, None)]
    assert sorted(collect_tuples(log_df, "reply_id")) == [(1,), (2,), (3,), (4,)]
    assert_same_rows(
        collect_tuples(
            summarize_evaluation(get_latest_verdicts(log_df), ["eval_run_id"])
        ),
        expected_runs,
    )
    assert_same_rows(
        collect_tuples(lake.read(tables.GRADING_RUNS).drop("k")), expected_runs
    )


def test_reply_ids_are_sequential_across_partitions(spark, lake, index, set_option):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    evaluate_answers(
        lake,
        make_golden_questions_df(spark, *["roads"] * 60),
        index,
        echo_context,
        lambda *_: '{"relevance": 5}',
    )
    log_df = lake.read(tables.JUDGE_LOG)
    assert sorted(collect_tuples(log_df, "question_id", "reply_id")) == [
        (i, i + 1) for i in range(60)
    ]
    assert len(log_df.inputFiles()) > 1


def test_generate_text_repartitions_prompts_across_tasks(spark):
    prompts_df = spark.range(0, 40, 1, 1).selectExpr("'Why?' AS prompt")
    replies_df = generate_text(
        prompts_df, lambda *_: str(TaskContext.get().partitionId()), tasks=4
    )
    assert len(set(collect_tuples(replies_df, "answer"))) == 4


def test_sector_request_calls_model_once_and_returns_sector_metrics(
    spark, lake, index, tmp_path
):
    def counting_model(prompt, max_tokens):
        with (tmp_path / "calls").open("a") as log_file:
            log_file.write("x")
        return moody_model(prompt, max_tokens)

    rows = [
        ("Clinics", "East", "Closed"),
        ("Clinics", "West", "Dropped"),
        ("Rural", "East", "Closed"),
    ]
    columns = ("primary_sector", "region", "status")
    projects = [
        {"commitment_usd": 1.0, **dict(zip(columns, row, strict=True))} for row in rows
    ]
    request = SectorRequest("rural clinics")
    features_df = build_features(make_input_df(spark, "projects", projects))
    answers_df = answer_sector_requests(
        lake, request, features_df, index, counting_model, hashed_term_counts
    )
    assert_same_rows(
        collect_tuples(answers_df, "sector", "region", "is_lowest", "error"),
        [
            ("Clinics", "East", False, "TimeoutError: no reply"),
            ("Clinics", "West", True, "TimeoutError: no reply"),
        ],
    )
    assert (tmp_path / "calls").read_text() == "x"


@pytest.mark.parametrize(("eps", "graded"), [(0.0, ["roads"]), (1e-9, ["roads", "?"])])
def test_positive_epsilon_includes_zero_vector_question_in_evaluation(
    spark, lake, index, eps, graded
):
    grades_df = evaluate_answers(
        lake,
        make_golden_questions_df(spark, "roads", "?", " "),
        index,
        echo_context,
        echo_context,
        eps=eps,
    )
    assert_same_rows(
        collect_tuples(grades_df, "question"), [(question,) for question in graded]
    )


def test_sector_briefing_preserves_metrics_when_model_fails(spark, lake, index):
    defaults = {"project_id": "P1", "status": "Closed", "commitment_usd": 2e6}
    projects = [
        defaults | {"primary_sector": "clinics", "region": "East"},
        defaults | {"primary_sector": "ports"},
    ]
    features_df = build_features(make_input_df(spark, "projects", projects))
    briefings_df = build_sector_briefings(
        lake,
        features_df,
        make_golden_questions_df(spark, "clinics", "clinics"),
        index,
        moody_model,
    )
    assert_same_rows(
        collect_tuples(
            briefings_df,
            "primary_sector",
            "n_projects",
            "lowest_region",
            "question_id",
            "answer",
            "error",
        ),
        [
            ("clinics", 1, "East", 0, None, "TimeoutError: no reply"),
            ("ports", 0, None, None, None, None),
        ],
    )
    assert collect_tuples(lake.read(tables.SECTOR_DRILLDOWN)) == [
        ("clinics", "East", 1, 100.0, 2.0)
    ]


def test_templated_briefing_covers_every_sector(spark):
    input_dir = data_dir("sf0.01")
    metric_columns = [
        "primary_sector",
        "n_projects",
        "lowest_region",
        "lowest_rate_pct",
    ]
    briefings_df = answers.templated_sector_briefing(spark, input_dir)
    expected = (
        run_sql(input_dir, answers.SECTOR_HYBRID_BRIEFING_SQL)
        .select(metric_columns)
        .to_pylist()
    )
    assert_same_rows(
        collect_tuples(briefings_df, *metric_columns),
        [tuple(row.values()) for row in expected],
    )
    assert all(
        answer.startswith("[Project ") and sources
        for answer, sources in collect_tuples(briefings_df, "answer", "sources")
    )


def test_hosted_queries_run_with_offline_models(spark):
    input_dir = data_dir("sf0.001")
    hosted_df = answers.hosted_answer_generation(spark, input_dir)
    batch_df = answers.batch_question_answering(spark, input_dir)
    assert_same_rows(
        collect_tuples(hosted_df, "question_id", "answer"),
        collect_tuples(batch_df, "question_id", "answer"),
    )
    verdicts = collect_dicts(answers.hosted_answer_judging(spark, input_dir))
    assert len(verdicts) == answers.judge_prompt_build(spark, input_dir).count()
    assert all(
        1 <= row["correctness"] <= 5 and row["model"] == "offline-stand-in"
        for row in verdicts
    )


def test_configured_chat_sends_chat_completion_request(spark, set_option, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
                timeout,
            )
        )
        return io.BytesIO(
            b'{"choices": [{"message": {"content": "first"}}, {"message": {"content": "second"}}]}'
        )

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    monkeypatch.setenv(HostedChat.token_variable, "made-up-token")
    set_option("spark.foliolake.chat.url", "https://models.example/chat")
    set_option("spark.foliolake.chat.model", "large")
    assert configured_chat(spark)("Why?", 50) == "first"
    expected_payload = {
        "messages": [{"role": "user", "content": "Why?"}],
        "max_tokens": 50,
        "model": "large",
    }
    assert sent_requests == [
        ("https://models.example/chat", "Bearer made-up-token", expected_payload, 120)
    ]


def test_hosted_embedder_restores_input_order():
    def reversed_transport(url, request, headers, timeout):
        return {
            "data": [
                {"index": i, "embedding": [len(text)]}
                for i, text in enumerate(request["input"])
            ][::-1]
        }

    assert HostedEmbedder("https://models.example", transport=reversed_transport)(
        ["a", "bb"]
    ) == [[1], [2]]


@pytest.mark.parametrize(
    ("statuses", "error", "n_waits"),
    [([429, 503], None, 2), ([503] * 3, ConnectionError, 2), ([400], HTTPError, 0)],
)
def test_hosted_chat_retries_only_transient_errors(
    monkeypatch, statuses, error, n_waits
):
    backoff_delays = []
    error_statuses = iter(statuses)

    def flaky_transport(url, request, headers, timeout):
        if status := next(error_statuses, None):
            raise HTTPError(url, status, "refused", {}, None)
        return {"choices": [{"message": {"content": "at last"}}]}

    monkeypatch.setattr("time.sleep", backoff_delays.append)
    chat = HostedChat("https://models.example", transport=flaky_transport)
    if error:
        with pytest.raises(error):
            chat("Why?", 50)
    else:
        assert chat("Why?", 50) == "at last"
    assert backoff_delays == pytest.approx([1, 2][:n_waits], rel=0.25)


def test_prompt_template_and_max_tokens_are_configurable(spark, index):
    questions_df = make_golden_questions_df(spark, "roads")
    template = "{question}? {context} Answer:"
    answers_df = answer_questions(
        questions_df, index, moody_model, k=1, max_tokens=700, template=template
    )
    assert collect_tuples(answers_df, "answer") == [
        ("700|roads? [Project P2]\nroads Answer:",)
    ]


def test_evaluation_history_includes_both_new_runs(spark):
    input_dir = data_dir("sf0.01")
    prior_stats = {
        row["question_id"]: row
        for row in run_sql(input_dir, answers.WEAKEST_QUESTIONS_SQL).to_pylist()
    }
    answered_sql = f"SELECT * FROM ({answers.CONTEXTS_SQL}) JOIN golden_questions USING (question_id)"
    cases = run_sql(
        input_dir, f"{answered_sql} WHERE reference IS NOT NULL"
    ).to_pylist()
    rows = {
        (row["k"], row["question_id"]): row
        for row in collect_dicts(answers.answer_evaluation_history(spark, input_dir))
    }
    assert len(rows) == 2 * len(cases) and {
        row["n_questions"] for row in rows.values()
    } == {len(cases)}
    for case in cases:
        reference_terms, context_terms = (
            set(re.findall(rb"[a-z0-9]+", case[c].encode().lower()))
            for c in ("reference", "context")
        )
        k5_row = rows[5, case["question_id"]]
        k10_row = rows[10, case["question_id"]]
        prior = prior_stats[case["question_id"]]
        assert (
            k10_row["correctness"]
            >= k5_row["correctness"]
            == 1
            + 4 * len(reference_terms & context_terms) // max(len(reference_terms), 1)
        )
        total = (
            prior["n_scores"] * (prior["mean_correctness"] or 0)
            + k5_row["correctness"]
            + k10_row["correctness"]
        )
        assert k5_row["history_correctness"] == pytest.approx(
            total / (prior["n_scores"] + 2)
        )
