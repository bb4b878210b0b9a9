"""Command-line interface: ``python -m foliolake --root LAKEHOUSE <job> ...``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from foliolake.models.configured import (
    MissingEndpointError,
    configured_chat,
    configured_embedder,
)
from foliolake.models.signatures import ChatModel, Embedder
from foliolake.operators.answering import embed_questions, sector_questions
from foliolake.operators.audit import table_history
from foliolake.operators.documents import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    Extractor,
    extract_text,
    form_feed_pages,
)
from foliolake.operators.embedding import NORM_EPSILON, summarize_embedding_health
from foliolake.operators.forest import ForestSettings
from foliolake.operators.profiling import profile_non_null_counts, value_counts
from foliolake.operators.retrieval import TOP_K
from foliolake.plans import (
    answers,
    dashboards,
    governance,
    indexing,
    search_index,
    training,
    transform,
    weekly,
)
from foliolake.plans.ingest import ingest_projects
from foliolake.runtime import create_local_df
from foliolake.session import get_session
from foliolake.sources import tables
from foliolake.sources.files import read_files
from foliolake.sources.inputs import inspect_input, read_input, stream_input
from foliolake.sources.lakehouse import Lakehouse, MissingTableError
from foliolake.sources.origins import ReportSource
from foliolake.sources.pdf import create_pdf_extractor
from foliolake.sources.registry import CHAMPION, MissingModelError
from foliolake.streaming.logs import stream_hourly_usage, stream_sessions
from foliolake.streaming.projects import (
    to_silver_input,
    stream_bronze,
    stream_gold,
    stream_scores,
    stream_silver,
)
from foliolake.streaming.reports import stream_best_passages, stream_chunks

Job = Callable[[Lakehouse, Namespace], DataFrame]

# Streaming job name -> (start function, source table, target table).
STREAMS = {
    "bronze": (stream_bronze, "api_pages", tables.STREAMED_BRONZE),
    "silver": (stream_silver, "projects_raw", tables.SILVER),
    "gold": (stream_gold, "api_pages", tables.GOLD),
    "scores": (stream_scores, "projects_raw", tables.STREAMED_SCORES),
    "chunks": (stream_chunks, "report_files", tables.CHUNKS),
    "passages": (stream_best_passages, "chunk_vectors", tables.BEST_PASSAGES),
    "usage": (stream_hourly_usage, "endpoint_usage", tables.HOURLY_USAGE),
    "sessions": (stream_sessions, "audit_events", tables.ACCESS_SESSIONS),
}


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_model_ref(text: str) -> int | str:
    return int(text) if text.isdigit() else text


ARGUMENTS = {
    "--input": {"required": True, "help": "folder of the input tables"},
    "source": {
        "help": "web address of the live search service, or a folder of input tables to replay"
    },
    "--project-feed": {
        "help": "web address of the live project feed, in place of the recorded requests"
    },
    "--report-feed": {
        "help": "web address of the live report search, in place of the recorded requests"
    },
    "--hits": {
        "type": int,
        "help": "stop the live search after this many reports; by default it goes to its end",
    },
    "--document-type": {"help": "ask the live search for this type of document only"},
    "--streamed": {
        "action": "store_true",
        "help": "read the records that the bronze stream has stored",
    },
    "folder": {"help": "a folder of report files"},
    "--projects": {"help": "score this Parquet table of your own projects instead"},
    "--amount-column": {
        "default": "commitment_usd",
        "help": "where that table has the amount",
    },
    "--model": {
        "type": _parse_model_ref,
        "default": CHAMPION,
        "help": "a model's version or name",
    },
    "--sector": {"help": "brief on this sector only"},
    "--cells": {
        "type": int,
        "help": "number of cells; by default it grows with the index",
    },
    "--pdf": {"action": "store_true", "help": "the reports are PDF files, not text"},
    "--size": {"type": int, "default": CHUNK_SIZE, "help": "characters per chunk"},
    "--overlap": {
        "type": int,
        "default": CHUNK_OVERLAP,
        "help": "characters that neighbouring chunks share",
    },
    "--force": {
        "action": "store_true",
        "help": "rebuild the index even if it is filled",
    },
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "trees in the forest",
    },
    "--depth": {
        "type": int,
        "default": ForestSettings.depth,
        "help": "greatest depth of a tree",
    },
    "question": {"nargs": "+", "help": "one or more questions"},
    "-k": {"type": int, "default": TOP_K, "help": "passages per question"},
    "--after": {
        "type": _parse_timestamp,
        "help": "cut-off for statements and access events; UTC by default",
    },
    "--billing-since": {
        "type": date.fromisoformat,
        "help": "first day of the billing report",
    },
    "--recent-rows": {"type": int, "help": "rows of each report on recent activity"},
    "--endpoint-rows": {"type": int, "help": "usage rows per endpoint"},
    "--job-id": {"help": "report on this job only"},
    "--user": {"help": "report on this email only"},
    "--endpoint": {"help": "report on this endpoint only"},
    "--table": {"help": "report on this table only"},
    "name": {"choices": STREAMS, "help": "what to keep current"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--run-id": {"help": "the run to start or resume; by default the current week"},
}
JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *arguments: str) -> Callable[[Job], Job]:
    """Register a function as a subcommand with the given ``ARGUMENTS`` keys. Its docstring is the help text."""

    def register(job: Job) -> Job:
        JOBS[name] = job, arguments
        return job

    return register


def _get_extractor(options: Namespace) -> Extractor:
    return create_pdf_extractor() if options.pdf else form_feed_pages


def _get_embedder(lake: Lakehouse, options: Namespace) -> Embedder:
    return configured_embedder(lake.spark, options.offline)


def _get_index_embedder(lake: Lakehouse, options: Namespace) -> Embedder:
    indexing.validate_index_model(lake, embedder := _get_embedder(lake, options))
    return embedder


def _get_chat_model(
    lake: Lakehouse, options: Namespace, role: str = "chat"
) -> ChatModel:
    return configured_chat(lake.spark, role, options.offline)


def _read_bronze(lake: Lakehouse, options: Namespace) -> DataFrame:
    return (
        to_silver_input(lake.read(tables.STREAMED_BRONZE))
        if options.streamed
        else lake.read(tables.BRONZE)
    )


def _questions(lake: Lakehouse, options: Namespace) -> DataFrame:
    return create_local_df(
        lake.spark,
        enumerate(options.question, start=1),
        "question_id bigint, question string",
    )


def _get_write_history(lake: Lakehouse, table: str | None) -> DataFrame:
    return table_history(lake.history(), table).orderBy("table_name", "rank")


@_register_job("ingest", "source")
def _ingest(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Load the project feed into bronze."""
    return profile_non_null_counts(
        ingest_projects(lake, ReportSource(options.source).project_pages(lake.spark))
    )


@_register_job("transform", "--streamed")
def _transform(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Rebuild silver, gold and the feature table from bronze."""
    transform.run_transform(lake, _read_bronze(lake, options))
    return lake.read(tables.LOAD_CHECKS)


@_register_job("upsert", "--streamed")
def _upsert(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Upsert bronze into the existing silver table, retaining projects missing from the load."""
    transform.upsert_silver(lake, _read_bronze(lake, options))
    return value_counts(lake.read(tables.SILVER_CHANGES), "change")


@_register_job("dashboards")
def _refresh_dashboards(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Refresh the dashboard widgets and app panels from silver."""
    silver_df = lake.read(tables.SILVER)
    dashboards.refresh_dashboard(lake, silver_df)
    return dashboards.refresh_app_panels(lake, silver_df)


@_register_job("train", "--trees", "--depth")
def _train(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Train the outcome model with and without date features, and promote the one without target leakage."""
    settings = ForestSettings(options.trees, options.depth)
    return training.compare_feature_sets(
        lake, lake.read(tables.FEATURES), settings=settings
    )


@_register_job("evaluate")
def _evaluate(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Evaluate the champion model on its test split."""
    return training.evaluate_stored_model(lake, lake.read(tables.FEATURES))


@_register_job("score", "--projects", "--amount-column", "--model")
def _score(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Score the active and proposed projects, or a user-supplied table, with a stored model."""
    if options.projects:
        return training.score_supplied_projects(
            lake, options.projects, options.model, options.amount_column
        )
    return training.score_open_projects(lake, lake.read(tables.SILVER), options.model)


@_register_job("extract", "folder", "--pdf")
def _extract(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Extract and store the text of every file in a directory."""
    texts_df = extract_text(
        read_files(lake.spark, options.folder, "*"), _get_extractor(options)
    )
    return value_counts(lake.write(tables.FOLDER_TEXTS, texts_df), "outcome")


@_register_job(
    "index",
    "source",
    "--hits",
    "--document-type",
    "--pdf",
    "--size",
    "--overlap",
    "--force",
)
def _index(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Download, chunk and embed the reports, unless the index is already populated."""
    source = ReportSource(options.source, options.hits, options.document_type)
    embedder = _get_embedder(lake, options)
    index_df = indexing.build_report_index(
        lake,
        source,
        embedder,
        _get_extractor(options),
        options.size,
        options.overlap,
        options.force,
    )
    return summarize_embedding_health(index_df)


@_register_job("reindex", "--pdf", "--size", "--overlap")
def _reindex(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Rebuild the chunks and the index from the stored reports, without downloading anything."""
    embedder = _get_embedder(lake, options)
    extractor = _get_extractor(options)
    return summarize_embedding_health(
        indexing.index_stored_reports(
            lake, embedder, extractor, options.size, options.overlap
        )
    )


@_register_job("sync", "--input", "--pdf", "--size", "--overlap")
def _sync(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Incrementally update the index with new and revised reports."""
    attempts_df = read_input(lake.spark, options.input, "report_files")
    embedder = _get_embedder(lake, options)
    indexing.sync_index(
        lake,
        attempts_df,
        embedder,
        _get_extractor(options),
        options.size,
        options.overlap,
    )
    return _get_write_history(lake, tables.INDEX)


@_register_job("repair")
def _repair(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Re-embed chunks with missing or invalid embeddings."""
    return summarize_embedding_health(
        indexing.repair_index(lake, _get_embedder(lake, options))
    )


@_register_job("cells", "--cells")
def _cluster_index(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Cluster the index into cells so that searches can avoid a full scan."""
    search_index.build_search_index(
        lake, lake.read(tables.INDEX), n_cells=options.cells
    )
    return lake.read(tables.SEARCH_CELLS, ["cell", "n_chunks"])


@_register_job("search", "question", "-k")
def _search(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Retrieve chunks for each question by approximate nearest neighbour search over the clustered index."""
    questions_df = embed_questions(
        _questions(lake, options), _get_index_embedder(lake, options)
    )
    return search_index.search_stored_index(lake, questions_df, options.k).orderBy(
        "question_id", "rank"
    )


@_register_job("ask", "question", "-k")
def _ask(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Answer questions from the report index."""
    questions_df = _questions(lake, options)
    index_df = lake.read(tables.INDEX)
    chat = _get_chat_model(lake, options)
    embedder = _get_index_embedder(lake, options)
    answers_df = answers.run_answering(
        lake, questions_df, index_df, chat, embedder, options.k
    )
    return answers_df.orderBy("question_id").select(
        "question", "outcome", "answer", "sources", "error"
    )


@_register_job("brief", "--sector", "-k")
def _brief(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Build sector briefings that combine completion metrics with findings from the reports."""
    features_df = lake.read(tables.FEATURES)
    index_df = lake.read(tables.INDEX)
    chat = _get_chat_model(lake, options)
    embedder = _get_index_embedder(lake, options)
    if options.sector is not None:
        request_df = sector_questions(
            features_df.filter(col("primary_sector") == options.sector)
        )
        briefings_df = answers.answer_sector_requests(
            lake, request_df, features_df, index_df, chat, embedder, options.k
        )
    else:
        briefings_df = answers.build_sector_briefings(
            lake,
            features_df,
            sector_questions(features_df),
            index_df,
            chat,
            embedder,
            options.k,
        )
    return briefings_df.drop("question_id")


@_register_job("grade", "--input", "-k")
def _grade(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Answer the golden questions, grade the answers with the judge model and list all evaluation runs."""
    golden_df = read_input(lake.spark, options.input, "golden_questions")
    index_df = lake.read(tables.INDEX)
    chat = _get_chat_model(lake, options)
    judge = _get_chat_model(lake, options, "judge")
    embedder = _get_index_embedder(lake, options)
    answers.evaluate_answers(
        lake, golden_df, index_df, chat, judge, embedder, options.k, NORM_EPSILON
    )
    return lake.read(tables.GRADING_RUNS).orderBy(desc("eval_run_id"))


@_register_job(
    "audit",
    "--input",
    *(f"--{field.name.replace('_', '-')}" for field in fields(governance.AuditOptions)),
)
def _audit(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Generate the ten governance reports from the platform logs."""
    logs = {
        name: inspect_input(lake.spark, options.input, name)
        for name in governance.LOG_COLUMNS
    }
    cli_values = {
        field.name: getattr(options, field.name)
        for field in fields(governance.AuditOptions)
    }
    audit_options = governance.AuditOptions(
        **{name: value for name, value in cli_values.items() if value is not None}
    )
    return governance.run_audit_reports(lake, logs, audit_options)


@_register_job("stream", "name", "--input", "--interval", "--pdf")
def _stream(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Process the files added to an input table since the last run."""
    start, source_table, target_table = STREAMS[options.name]
    inputs = [stream_input(lake.spark, options.input, source_table)]
    if start is stream_best_passages:
        inputs.insert(0, read_input(lake.spark, options.input, "golden_questions"))
    elif start is stream_chunks:
        inputs.append(_get_extractor(options))
    start(lake, *inputs, interval=options.interval).awaitTermination()
    return _get_write_history(lake, target_table)


@_register_job("history", "--table")
def _show_history(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Show the write history of the tables in this lakehouse."""
    return _get_write_history(lake, options.table)


@_register_job(
    "weekly",
    "--input",
    "--project-feed",
    "--report-feed",
    "--hits",
    "--document-type",
    "--run-id",
    "--pdf",
    "--trees",
    "--depth",
    "--force",
)
def _run_weekly_refresh(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Run or resume the full weekly refresh."""
    run_id = options.run_id or f"{datetime.now(UTC):%G-W%V}"
    settings = weekly.WeeklySettings(
        _get_embedder(lake, options),
        _get_chat_model(lake, options),
        _get_chat_model(lake, options, "judge"),
        _get_extractor(options),
        ForestSettings(options.trees, options.depth),
        options.force,
        project_origin=ReportSource(options.project_feed or options.input),
        report_origin=ReportSource(
            options.report_feed or options.input, options.hits, options.document_type
        ),
    )
    weekly.run_weekly_refresh(lake, options.input, run_id, settings)
    return weekly.summarize_refresh(lake, run_id)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="foliolake")
    parser.add_argument("--root", required=True, help="folder or URI of the lakehouse")
    parser.add_argument(
        "--namespace",
        help="also show the tables in Spark's catalog, as <namespace>_<layer>.<table>",
    )
    parser.add_argument(
        "--offline",
        action="store_true",
        help="let stand-ins answer for models that have no URL",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("foliolake").setLevel(logging.INFO)
    lake = Lakehouse(get_session(), options.root, options.namespace)
    lake.create_layers()
    try:
        options.job(lake, options).show(options.rows, truncate=False)
    except (MissingTableError, MissingModelError) as exc:
        raise SystemExit(
            f"{exc} in {lake.root}; run the job that makes it first"
        ) from None
    except (MissingEndpointError, ModuleNotFoundError) as exc:
        raise SystemExit(str(exc)) from None
