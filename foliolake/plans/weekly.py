"""The weekly refresh pipeline, from feed pages and report files to evaluation.

    ingest -> transform -> train --+
                                   +--> evaluate
    index -------------------------+

Any scheduler can trigger it. Rerunning with the same run id skips the tasks that have already succeeded.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, max_by

from foliolake.models.signatures import ChatModel, Embedder
from foliolake.operators.documents import Extractor, form_feed_pages
from foliolake.operators.embedding import NORM_EPSILON
from foliolake.operators.forest import ForestSettings
from foliolake.plans.answers import evaluate_answers
from foliolake.plans.indexing import (
    build_report_index,
    repair_index,
    validate_index_model,
)
from foliolake.plans.ingest import ingest_projects
from foliolake.plans.training import evaluate_stored_model, train_champion
from foliolake.plans.transform import run_transform
from foliolake.runtime import in_parallel, create_local_df
from foliolake.sources import tables
from foliolake.sources.inputs import read_input
from foliolake.sources.journal import CommitLog
from foliolake.sources.lakehouse import Lakehouse
from foliolake.sources.origins import ReportSource
from foliolake.sources.registry import ModelRegistry

log = logging.getLogger(__name__)

# Maps each task to the upstream tasks that must succeed before it starts.
TASK_DEPENDENCIES = {
    "ingest": (),
    "transform": ("ingest",),
    "train": ("transform",),
    "index": (),
    "evaluate": ("train", "index"),
}
# Each entry is (output name, producing task, table name).
OUTPUTS = [
    ("bronze", "ingest", tables.BRONZE),
    ("silver", "transform", tables.SILVER),
    ("gold", "transform", tables.GOLD),
    ("features", "transform", tables.FEATURES),
    ("model", "train", "model"),
    ("metadata", "index", tables.REPORT_METADATA),
    ("chunks", "index", tables.CHUNKS),
    ("embeddings", "index", tables.INDEX),
    ("test_scores", "evaluate", tables.TEST_SCORES),
    ("eval_results", "evaluate", tables.ANSWER_GRADES),
]


@dataclass(frozen=True)
class WeeklySettings:
    """The models used by a refresh, and optional sources that override the input directory.

    A populated report index is reused unless ``rebuild_index`` is set; only its failed chunks are re-embedded.
    """

    embedder: Embedder
    generator: ChatModel
    judge: ChatModel
    extractor: Extractor = form_feed_pages
    forest: ForestSettings = ForestSettings()
    rebuild_index: bool = False
    project_origin: ReportSource | None = None
    report_origin: ReportSource | None = None


def _task_journal(lake: Lakehouse, run_id: str, task: str) -> CommitLog:
    return CommitLog(lake.spark, f"{lake.root}/runs/{run_id}/{task}")


def get_task_state(lake: Lakehouse, run_id: str, task: str) -> str:
    """Return ``pending``, ``running``, ``failed`` or ``succeeded``. A task that was killed stays ``running``."""
    return (_task_journal(lake, run_id, task).read() or {"state": "pending"})["state"]


def _run_task(
    lake: Lakehouse, run_id: str, task: str, task_fn: Callable[[], object]
) -> None:
    def record_state(state: str) -> None:
        log.info("Task %s of run %s: %s", task, run_id, state)
        _task_journal(lake, run_id, task).add(
            {"state": state, "at": datetime.now(UTC).isoformat()}
        )

    record_state("running")
    try:
        task_fn()
    except Exception:
        record_state("failed")
        raise
    record_state("succeeded")


def _build_tasks(
    lake: Lakehouse, input_dir: str, settings: WeeklySettings
) -> dict[str, Callable[[], object]]:
    spark = lake.spark
    projects = settings.project_origin or ReportSource(input_dir)
    reports = settings.report_origin or ReportSource(input_dir)

    def index_reports() -> None:
        build_report_index(
            lake,
            reports,
            settings.embedder,
            settings.extractor,
            force=settings.rebuild_index,
        )
        validate_index_model(lake, settings.embedder)
        if lake.metrics(tables.INDEX).get("missing_vectors"):
            repair_index(lake, settings.embedder)

    def grade_answers() -> None:
        golden = read_input(spark, input_dir, "golden_questions")
        chunks = lake.read(tables.INDEX)
        # The epsilon retains questions with all-zero embeddings; dropping them would inflate the mean scores.
        evaluate_answers(
            lake,
            golden,
            chunks,
            settings.generator,
            settings.judge,
            settings.embedder,
            eps=NORM_EPSILON,
        )

    def evaluate() -> None:
        in_parallel(
            spark,
            [
                lambda: evaluate_stored_model(lake, lake.read(tables.FEATURES)),
                grade_answers,
            ],
        )

    return {
        "ingest": lambda: ingest_projects(lake, projects.project_pages(spark)),
        "transform": lambda: run_transform(lake, lake.read(tables.BRONZE)),
        "train": lambda: train_champion(
            lake, lake.read(tables.FEATURES), settings.forest
        ),
        "index": index_reports,
        "evaluate": evaluate,
    }


def run_weekly_refresh(
    lake: Lakehouse,
    input_dir: str,
    run_id: str,
    settings: WeeklySettings,
    stop_after: str | None = None,
) -> None:
    """Run or resume a refresh from the tables in ``input_dir``. Tasks downstream of ``stop_after`` are skipped."""
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"A run id is made of letters, digits, dots and dashes, unlike {run_id!r}"
        )
    if stop_after not in (None, *TASK_DEPENDENCIES):
        raise ValueError(f"There is no task {stop_after!r}")
    lake = replace(lake, run_id=run_id)
    lake.create_layers()
    task_fns = _build_tasks(lake, input_dir, settings)

    def run_branch(*branch: str) -> None:
        for task in branch:
            upstream = TASK_DEPENDENCIES[task]
            ready = stop_after not in upstream and all(
                get_task_state(lake, run_id, t) == "succeeded" for t in upstream
            )
            if ready and get_task_state(lake, run_id, task) != "succeeded":
                _run_task(lake, run_id, task, task_fns[task])

    in_parallel(
        lake.spark,
        [
            lambda: run_branch("ingest", "transform", "train"),
            lambda: run_branch("index"),
        ],
    )
    run_branch("evaluate")


def summarize_refresh(lake: Lakehouse, run_id: str) -> DataFrame:
    """Return each output's task, latest row count (training rows for the model) and number of writes in this run."""
    writes = lake.history().selectExpr(
        "table_name", "version", "run_id", "bigint(operation_metrics['rows']) AS n_rows"
    )
    versions = ModelRegistry(lake).versions()
    models = versions.selectExpr(
        "'model' AS table_name", "version", "run_id", "n_train AS n_rows"
    )
    return (
        create_local_df(
            lake.spark, OUTPUTS, "output string, task string, table_name string"
        )
        .join(writes.unionByName(models), "table_name", "left")
        .groupBy("output", "task")
        .agg(
            max_by("n_rows", "version").alias("n_rows"),
            count_if(col("run_id") == run_id).cast("int").alias("times_built"),
        )
    )
