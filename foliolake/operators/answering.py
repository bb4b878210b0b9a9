"""Retrieval-augmented generation (RAG) over a table of questions and a corpus of report passages."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from foliolake.functions.text import fill_template, is_blank, lower_ascii, array_literal
from foliolake.functions.vectors import EMBEDDING_WIDTH, is_searchable
from foliolake.models.prompts import ANSWER_TEMPLATE, PASSAGE_SEPARATOR
from foliolake.models.signatures import ChatModel, Embedder, describe_failure
from foliolake.operators.embedding import embed_text
from foliolake.operators.features import UNKNOWN
from foliolake.operators.joins import lookup_join
from foliolake.operators.portfolio import lowest_region, sector_drilldown
from foliolake.operators.ranking import deduplicate
from foliolake.operators.retrieval import (
    TOP_K,
    filter_non_blank_questions,
    retrieve_top_k,
)
from foliolake.runtime import extend_schema, materialize

MAX_ANSWER_TOKENS = 600
# Maximum number of sector names collected to the driver for matching against questions.
MAX_SECTORS = 20_000
SECTOR_QUESTION_TEMPLATE = (
    "Which difficulties and lessons do the reports on {sector} projects describe?"
)


@dataclass(frozen=True)
class RecordedReplies:
    """Chat model substitute that replays the latest logged ``reply`` for each ``question_id``."""

    log: DataFrame

    def newest(self) -> DataFrame:
        """Return the ``question_id`` and latest ``reply`` for each question in the log."""
        latest = deduplicate(
            self.log, ["question_id"], [desc("replied_at"), desc("reply_id")]
        )
        return latest.select("question_id", "reply")


def cite_sources(passages: Column) -> Column:
    """Return the sorted, distinct project IDs from an array of passages."""
    return sort_array(array_distinct(array_compact(passages["project_id"])))


def build_context(hits: DataFrame) -> DataFrame:
    """Aggregate each question's hits into ranked ``passages``, ``chunk_ids``, ``sources`` and ``context`` text."""
    passage = struct("rank", "chunk_id", "project_id", "score", "text")
    grouped = hits.groupBy("question_id").agg(
        sort_array(collect_list(passage)).alias("passages")
    )

    def format_passage(hit: Column) -> Column:
        return concat(
            lit("[Project "),
            coalesce(hit["project_id"], lit("unknown")),
            lit("]\n"),
            hit["text"],
        )

    passages = col("passages")
    return grouped.withColumns(
        {
            "chunk_ids": passages["chunk_id"],
            "sources": cite_sources(passages),
            "context": array_join(
                transform(passages, format_passage), PASSAGE_SEPARATOR
            ),
        }
    )


def build_prompts(df: DataFrame, template: str = ANSWER_TEMPLATE) -> DataFrame:
    """Add a ``prompt`` column by filling the template's ``{column}`` placeholders."""
    return df.withColumn("prompt", fill_template(template))


def generate_text(
    prompts: DataFrame,
    generator: ChatModel | RecordedReplies,
    max_tokens: int = MAX_ANSWER_TOKENS,
    output: str = "answer",
    tasks: int | None = None,
    concurrency_per_task: int = 8,
) -> DataFrame:
    """Replace each non-null ``prompt`` with the model's reply in ``output``, or with an ``error`` if the call fails.

    Prompts are repartitioned across ``tasks`` tasks (one per core by default), each making up to
    ``concurrency_per_task`` concurrent calls.
    Every action on the result calls the model again, so materialize it before reuse.
    """
    prompts = prompts.drop(output, "error")
    if isinstance(generator, RecordedReplies):
        replayed = prompts.join(
            generator.newest().withColumnRenamed("reply", output), "question_id", "left"
        )
        reply = when(col("prompt").isNotNull(), col(output))
        return replayed.withColumns(
            {output: reply, "error": lit(None).cast("string")}
        ).drop("prompt")

    def call_model(prompt: str | None) -> tuple[pa.StringScalar | None, str | None]:
        try:
            return (
                None
                if prompt is None
                else pa.scalar(generator(prompt, max_tokens), pa.string())
            ), None
        except Exception as error:
            return None, describe_failure(error)

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency_per_task) as pool:
            for batch in batches:
                results = list(pool.map(call_model, batch["prompt"].to_pylist()))
                for position, name in enumerate([output, "error"]):
                    batch = batch.append_column(
                        name,
                        pa.array([result[position] for result in results], pa.string()),
                    )
                yield batch.drop_columns("prompt")

    repartitioned = prompts.repartition(
        tasks or prompts.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned.mapInArrow(
        generate,
        extend_schema(prompts.drop("prompt"), f"{output} string, error string"),
    )


def embed_questions(questions: DataFrame, embedder: Embedder) -> DataFrame:
    """Recompute and materialize question embeddings. Blank questions skip the model and get a null embedding."""
    question = col("question")
    model_inputs = questions.withColumn("_posed", when(~is_blank(question), question))
    return materialize(
        embed_text(model_inputs, embedder, "_posed").drop("_posed", "error")
    )


def answer_questions(
    questions: DataFrame,
    corpus: DataFrame,
    generator: ChatModel,
    embedder: Embedder | None = None,
    k: int = TOP_K,
    eps: float = 0.0,
    max_tokens: int = MAX_ANSWER_TOKENS,
    template: str = ANSWER_TEMPLATE,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Return every question with its ``outcome``, ``passages``, ``chunk_ids``, ``sources``, ``answer`` and ``error``.

    The outcome is ``blank``, ``no_vector`` or ``answered``; a failed model call yields a null answer and an error.
    Questions must have an ``embedding`` column unless an ``embedder`` is given, which must match the corpus's model.
    If ``eps`` is positive, questions with a zero vector are also answered (see ``retrieve_top_k``).
    """
    if embedder:
        questions = embed_questions(questions, embedder)
    hits = retrieve_top_k(
        filter_non_blank_questions(questions),
        corpus,
        k,
        eps,
        with_text=True,
        width=width,
    )
    searchable = is_searchable(col("embedding"), width, keep_zero=eps > 0)
    outcome = (
        when(is_blank(col("question")), "blank")
        .when(searchable, "answered")
        .otherwise("no_vector")
    )
    array_defaults = {
        name: coalesce(name, array()) for name in ("passages", "chunk_ids", "sources")
    }
    with_context = (
        questions.withColumn("outcome", outcome)
        .drop("embedding")
        .join(build_context(hits), "question_id", "left")
        .withColumns(
            {
                **array_defaults,
                "context": coalesce("context", when(col("outcome") == "answered", "")),
            }
        )
    )
    return generate_text(
        build_prompts(with_context, template).drop("context"), generator, max_tokens
    )


def sector_questions(
    features: DataFrame, template: str = SECTOR_QUESTION_TEMPLATE
) -> DataFrame:
    """Build one templated question per sector, without embeddings."""
    sectors = features.selectExpr("primary_sector AS sector").distinct()
    question = fill_template(template).alias("question")
    return sectors.select(xxhash64("sector").alias("question_id"), question, "sector")


def hybrid_query(
    features: DataFrame,
    questions: DataFrame,
    corpus: DataFrame,
    generator: ChatModel,
    embedder: Embedder | None = None,
    k: int = TOP_K,
) -> DataFrame:
    """Return each sector's completion metrics and the answer to its first question, retrieving from all reports.

    Metrics are still returned when a sector has no question or its model call fails.
    """
    metrics = lowest_region(features).selectExpr(
        "primary_sector",
        "sector_projects AS n_projects",
        "sector_regions AS n_regions",
        "region AS lowest_region",
        "completion_rate_pct AS lowest_rate_pct",
    )
    first_questions = deduplicate(
        questions.filter("sector IS NOT NULL"), ["sector"], ["question_id"]
    )
    answers = answer_questions(
        first_questions, corpus, generator, embedder, k
    ).selectExpr(
        "sector AS primary_sector", "question_id", "sources", "answer", "error"
    )
    return (
        features.select("primary_sector")
        .distinct()
        .join(metrics, "primary_sector", "left")
        .join(answers, "primary_sector", "left")
        .fillna({"n_projects": 0, "n_regions": 0})
        .withColumn("sources", coalesce("sources", array()))
    )


def infer_missing_sectors(requests: DataFrame, sectors: DataFrame) -> DataFrame:
    """Fill a null ``sector`` with the largest sector (by project count) mentioned in ``question``, if any.

    ``sectors`` is the output of ``lowest_region``.
    """
    known_sectors = sectors.filter(~col("primary_sector").isin("", UNKNOWN))
    largest_first = known_sectors.orderBy(desc("sector_projects"), "primary_sector")
    names = [row["primary_sector"] for row in largest_first.take(MAX_SECTORS + 1)]
    if len(names) > MAX_SECTORS:
        raise ValueError(f"There are more than {MAX_SECTORS} sectors")
    matches = F.filter(
        array_literal(names),
        lambda name: lower_ascii(col("question")).contains(lower_ascii(name)),
    )
    return requests.withColumn("sector", coalesce("sector", get(matches, 0)))


def answer_with_figures(answers: DataFrame, features: DataFrame) -> DataFrame:
    """Join each answer to the per-region metrics for its ``sector``. An unmatched answer is kept as a single row."""
    sectors = materialize(lowest_region(features))
    lowest = sectors.selectExpr("primary_sector", "region AS lowest")
    metrics = (
        sector_drilldown(features)
        .join(lowest, "primary_sector")
        .withColumnRenamed("primary_sector", "sector")
    )
    metrics = metrics.withColumn("is_lowest", col("region") == col("lowest")).drop(
        "lowest"
    )
    return lookup_join(
        infer_missing_sectors(answers, sectors),
        materialize(metrics),
        ["sector"],
        spread_by="question_id",
    )
