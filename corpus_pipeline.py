"""Pipeline that turns raw documents into packed training sequences. Entry point: ``run(spark, input_dir)``.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foliolake.llm.corpus import read_corpus
from foliolake.llm.decontamination import drop_contaminated
from foliolake.llm.jaccard import drop_near_duplicates
from foliolake.llm.packing import assemble_sequences, pack_pieces
from foliolake.llm.pii import redact_pii, train_pii_tagger
from foliolake.llm.pii_examples import default_examples
from foliolake.llm.quality import drop_low_quality
from foliolake.llm.tokenizing import tokenize_and_split, tokenizer_file
from foliolake.runtime import materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Does not deduplicate."""
    return drop_low_quality(docs)


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Ids are unique after this stage: null ids are dropped, and duplicate ids keep the row whose text sorts last.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, input_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. All rows are kept; null text becomes empty."""
    redacted_df = redact_pii(docs, train_pii_tagger(default_examples(docs)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Return one row per sequence of 2,048 token ids, with its documents. Null text yields only an end token."""
    return assemble_sequences(
        pack_pieces(tokenize_and_split(docs, tokenizer_file(), id_bytes=2))
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the documents in ``input_dir``, materializing each result to shared storage.

    Extra columns pass through to the last stage. An empty input produces no sequences.
    """
    docs = read_corpus(spark, input_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir))
    return docs
