"""Exact cosine similarity search for a table of questions over a table of chunks.

Chunks are scored in their existing partitions. Each task multiplies its chunks by the question matrix and emits only
its top ``k`` per question, so the full score matrix is never expanded into rows and no vectors are shuffled. When
there are too many questions to broadcast, both sides are split into blocks and each block pair is searched the same way.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    ceil,
    col,
    concat,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliolake.functions.text import is_blank
from foliolake.functions.vectors import EMBEDDING_WIDTH
from foliolake.operators.joins import lookup_join
from foliolake.operators.matrices import row_norms, iter_vector_blocks
from foliolake.operators.ranking import top_n_per_group
from foliolake.operators.scoreboard import SearchConfig
from foliolake.runtime import extend_schema, materialize

TOP_K = 5
# At 1,024 floats per question, this limits the broadcast to 16 MB.
MAX_BROADCAST_QUESTIONS = 4096
MAX_BROADCAST_HITS = 500_000
TILE_CHUNKS = 16_384


def _search_block_pairs(
    config: SearchConfig,
    questions: DataFrame,
    chunks: DataFrame,
    questions_per_block: int,
    schema: StructType,
) -> DataFrame:
    """Search each block of questions against each block of chunks in the same scope.

    Each ``within`` value is a scope whose block count depends on its size. Hashing unique IDs keeps blocks balanced.
    """
    if config.within:
        questions = questions.withColumn(
            "_scope", explode(array_distinct(config.within))
        ).drop(config.within)
        chunks = chunks.withColumn("_scope", col(config.within))
    else:
        questions = questions.withColumn("_scope", lit(0))
        chunks = chunks.withColumn("_scope", lit(0))

    def count_blocks(df: DataFrame, block_size: int, axis: str) -> DataFrame:
        return df.groupBy("_scope").agg(ceil(count("*") / block_size).alias(axis))

    block_counts = materialize(
        count_blocks(questions, questions_per_block, "_across").join(
            count_blocks(chunks, TILE_CHUNKS, "_down"), "_scope"
        )
    )
    tile_keys = block_counts.columns
    arrow_schema = to_arrow_schema(schema)
    unfiltered_config = replace(config, within=None)

    def group_by_tile(
        df: DataFrame, key: str, hash_axis: str, replication_axis: str
    ) -> GroupedData:
        with_counts = lookup_join(
            df, block_counts, ["_scope"], spread_by=key, how="inner"
        )
        bucketed = with_counts.withColumn(hash_axis, pmod(xxhash64(key), hash_axis))
        return bucketed.withColumn(
            replication_axis, explode(sequence(lit(0), col(replication_axis) - 1))
        ).groupBy(tile_keys)

    def search_tile(question_block: pa.Table, chunk_block: pa.Table) -> pa.Table:
        matches = list(
            unfiltered_config.best_matches(
                question_block, chunk_block.drop_columns(tile_keys).to_batches()
            )
        )
        return pa.Table.from_batches(matches) if matches else arrow_schema.empty_table()

    left = group_by_tile(questions, "question_id", "_across", "_down")
    right = group_by_tile(chunks, "chunk_id", "_down", "_across")
    return left.cogroup(right).applyInArrow(search_tile, schema)


def retrieve_top_k(
    questions: DataFrame,
    corpus: DataFrame,
    k: int = TOP_K,
    eps: float = 0.0,
    within: str | None = None,
    carry: Sequence[str] = ("project_id",),
    with_text: bool = False,
    width: int = EMBEDDING_WIDTH,
    max_broadcast: int = MAX_BROADCAST_QUESTIONS,
) -> DataFrame:
    """Return the top ``k`` chunks per ``question_id``: ``rank``, ``chunk_id``, the ``carry`` columns and ``score``.

    Ties are broken by ``chunk_id``. Vectors that don't consist of ``width`` finite values are skipped. So are zero
    vectors, unless ``eps`` is positive: it is added to both norms, so they score 0. ``within`` names a column of
    the corpus and an array column of the questions, and restricts each question to the values it lists.
    ``with_text`` joins ``text`` onto the final hits, which keeps it out of the search.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    scope_columns = [within] if within else []
    queries = questions.select("question_id", *scope_columns, "embedding").filter(
        array_size("embedding") == width
    )
    chunks = corpus.select(
        *dict.fromkeys(["chunk_id", *carry, *scope_columns]), "embedding"
    )
    schema = extend_schema(chunks.drop("embedding"), "score double").add(
        queries.schema["question_id"]
    )
    config = SearchConfig(k, eps, width, within)

    collected_queries = queries.limit(max_broadcast + 1).toArrow()
    can_broadcast = collected_queries.num_rows <= max_broadcast
    if can_broadcast:
        broadcast_queries = corpus.sparkSession.sparkContext.broadcast(
            collected_queries
        )
        candidates = chunks.mapInArrow(
            lambda batches: config.best_matches(broadcast_queries.value, batches),
            schema,
        )
    else:
        candidates = _search_block_pairs(config, queries, chunks, max_broadcast, schema)
    hits = top_n_per_group(candidates, ["question_id"], [desc("score"), "chunk_id"], k)

    columns = ["question_id", "rank", "chunk_id", *carry, "score"]
    if not with_text:
        return hits.select(columns)
    texts = corpus.select("chunk_id", "text")
    if can_broadcast and collected_queries.num_rows * k <= MAX_BROADCAST_HITS:
        return texts.join(broadcast(hits), "chunk_id").select(*columns, "text")
    return lookup_join(
        materialize(hits), texts, ["chunk_id"], spread_by="question_id", how="inner"
    ).select(*columns, "text")


def compute_cosine_scores(
    query: Sequence[float], corpus: DataFrame, eps: float = 0.0
) -> DataFrame:
    """Replace each valid ``embedding`` with its ``score`` against ``query``. See ``retrieve_top_k`` for ``eps``."""
    query_vector = np.asarray(query, np.float64)
    query_norm = row_norms(query_vector[None])[0] + eps
    if not 0 < query_norm < math.inf:
        raise ValueError("The query vector must be finite and not all zeros")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks, matrix, norms in iter_vector_blocks(
            batches, len(query_vector), eps > 0
        ):
            scores = (matrix * query_vector).sum(axis=1) / (query_norm * (norms + eps))
            yield chunks.append_column("score", pa.array(scores)).drop_columns(
                "embedding"
            )

    return corpus.mapInArrow(
        score_batches, extend_schema(corpus.drop("embedding"), "score double")
    )


def filter_non_blank_questions(questions: DataFrame) -> DataFrame:
    """Drop questions that are null or contain only whitespace."""
    return questions.filter(~is_blank(col("question")))


def format_passage_previews(hits: DataFrame, width: int = 400) -> DataFrame:
    """Round scores to 3 decimal places and replace the text with a truncated preview ending in an ellipsis."""
    preview = concat(substring("text", 1, width), lit("\N{HORIZONTAL ELLIPSIS}"))
    return hits.withColumns({"score": F.round("score", 3), "preview": preview}).drop(
        "text"
    )
