from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from foliolake.llm.tokenizing import tokenizer_file
from foliolake.runtime import create_local_df
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import collect_dicts, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(1)
CLEAN, LEAKED, PRIVATE, OTHER = (" ".join(generate_words(RNG, 100)) for _ in range(4))
# The email address is synthetic test data.
TEXTS = {
    1: CLEAN,
    2: f"{CLEAN} again",
    3: LEAKED,
    4: f"{PRIVATE} jo@mail.example",
    5: "buy now " * 50,
    6: None,
    7: "",
    8: " ".join(generate_words(RNG, 30_000)),
    None: OTHER,
}


def write_corpus(spark, corpus_dir, id_text_pairs):
    rows = [(doc_id, text, None, None, None) for doc_id, text in id_text_pairs]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "kept", "row", "spans", "size"
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, LEAKED[200:400])], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return docs


def test_output_sequences_contain_only_clean_text(spark, tmp_path):
    write_corpus(spark, tmp_path, [*TEXTS.items(), (1, CLEAN)])
    pieces_by_doc = {}
    for row in collect_dicts(corpus_pipeline.run(spark, str(tmp_path))):
        ids = iter(row["input_ids"])
        for doc_id, start, length in zip(
            row["doc_ids"], row["starts"], row["lengths"], strict=True
        ):
            pieces_by_doc.setdefault(doc_id, {})[start] = [
                next(ids) for _ in range(length)
            ]
    decode = Tokenizer.from_file(tokenizer_file()).decode
    texts = {
        doc_id: decode([i for _, ids in sorted(pieces.items()) for i in ids][:-1])
        for doc_id, pieces in pieces_by_doc.items()
    }
    assert texts == {1: CLEAN, 4: f"{PRIVATE} [EMAIL]", 8: TEXTS[8]}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [1, 1, 2, 3, 4, 8, None]),
        ("near_duplicates", [1, 3, 4, 5, 6, 7, 8]),
        ("decontamination", [1, 2, 4, 5, 6, 7, 8]),
        ("personal_data", [1, 1, 2, 3, 4, 5, 6, 7, 8, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, name, kept
):
    docs = write_corpus(spark, tmp_path, [*TEXTS.items(), (1, CLEAN)])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert result_df.dtypes == docs.dtypes
    assert sorted(collect_tuples(result_df, "doc_id", "kept"), key=str) == [
        (doc_id, "other") for doc_id in kept
    ]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
