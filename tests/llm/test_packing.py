from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from foliolake.llm.cutting_stock import plan_bins, price_patterns, solve_relaxation
from foliolake.llm.packing import assemble_sequences, pack_pieces
from foliolake.llm.queries import packed_pieces
from foliolake.llm.tokenizing import tokenize_and_split, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    make_docs_with_invalid_ids,
    with_conflicting_columns,
)
from tests.support import data_dir, collect_dicts, read_input_rows, collect_tuples


def encode_all(texts, tokenizer_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packing_round_trips_every_document(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        " ",
        " ",
        "\x85",
        "\x1c",
        "a",
        "'s",
        "é",
        "7",
        "!",
        "<|endoftext|>",
        "…",
    ]
    fuzzed_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        " ".join(generate_words(rng, 60_000)),
        "a" + " a" * 126,
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, texts), tokenizer_file(name), 128), 128
    )

    pieces_by_doc = defaultdict(dict)
    for row in collect_dicts(assemble_sequences(packed_df, 128, pad_id=-1)):
        ids, n_tokens = row["input_ids"], row["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 128) and set(
            ids[n_tokens:]
        ) <= {-1}
        for doc_id, start, length in zip(
            row["doc_ids"], row["starts"], row["lengths"], strict=True
        ):
            assert start not in pieces_by_doc[doc_id]
            pieces_by_doc[doc_id][start], ids = ids[:length], ids[length:]
    for doc_id, expected in enumerate(encode_all(texts, name)):
        assert [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ] == expected


def test_corpus_is_packed_tightly_without_gaps(spark):
    docs = read_input_rows(data_dir("sf0.01"), "documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            encode_all(doc["text"] for doc in docs),
            strict=True,
        )
    )
    sequence_lengths = Counter()
    for piece in sorted(
        collect_dicts(packed_pieces(spark, data_dir("sf0.01"))),
        key=lambda row: row["offset"],
    ):
        ids = tokens_by_doc[piece["doc_id"]]
        piece_tokens = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
        assert (piece["ids_crc32"], piece["doc_tokens"]) == (
            zlib.crc32(piece_tokens),
            len(ids),
        )
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sequence_lengths.total()
        > 0.99 * 2048 * len(sequence_lengths)
    )


def test_handles_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_docs_with_invalid_ids(spark, "two words"), "length", "ids", "offset"
    )
    packed_df = pack_pieces(tokenize_and_split(docs, tokenizer_file()))
    assert sorted(
        collect_tuples(packed_df, "doc_id", "length", "sequence_id", "offset")
    ) == [(1, 3, 0, 0), (2, 3, 0, 3)]
    assert (
        collect_dicts(
            assemble_sequences(
                pack_pieces(tokenize_and_split(docs.limit(0), tokenizer_file()))
            )
        )
        == []
    )


def test_rejects_piece_exceeding_max_length(spark):
    with pytest.raises(ValueError, match="1 to 4 tokens"):
        pack_pieces(
            tokenize_and_split(documents(spark, ["a b c d e f"]), tokenizer_file()),
            max_length=4,
        )


def test_rejects_token_id_that_overflows_id_bytes(spark):
    with pytest.raises(Exception, match="does not fit 2 bytes"):
        tokenize_and_split(
            documents(spark, ["a"]), tokenizer_file(), end_id=70_000, id_bytes=2
        ).collect()


def test_pricing_finds_max_value_pattern():
    def brute_force_knapsack(values, capacity):
        return max(
            [
                0,
                *(
                    values[size - 1] + brute_force_knapsack(values, capacity - size)
                    for size in range(1, capacity + 1)
                ),
            ]
        )

    for values in np.random.default_rng(2).normal(size=(20, 9)):
        patterns = price_patterns(values)
        assert (patterns @ np.arange(1, 10) <= 9).all()
        assert max((patterns @ values).max(), 0) == pytest.approx(
            brute_force_knapsack(values, 9)
        )


def test_bin_plan_beats_first_fit_decreasing_worst_case():
    demand = np.zeros(100, np.int64)
    demand[[50, 26, 25, 22]] = [6000, 6000, 6000, 12_000]
    assert sum(plan_bins(demand).values()) == 9000


@pytest.mark.parametrize("items", [1, 300, 10**12])
def test_bin_plan_meets_demand_exactly(items):
    rng = np.random.default_rng(3)
    demand = rng.multinomial(items, rng.dirichlet(np.ones(64)))
    plan, packed_counts = plan_bins(demand), Counter()
    for pattern, n_bins in plan.items():
        assert sum(pattern) <= 64
        packed_counts.update(
            {size: n_bins * count for size, count in Counter(pattern).items()}
        )
    assert [packed_counts[size] for size in range(1, 65)] == demand.tolist()
    assert sum(plan.values()) <= 1.001 * solve_relaxation(demand)[1].sum() + 3
