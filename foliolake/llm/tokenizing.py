"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from foliolake.llm.corpus import (
    CHUNK_BYTES,
    Columns,
    arrow_schema,
    deduplicate_by_id,
    with_bounded_batches,
    record_batch,
    sanitize_text,
)
from foliolake.llm.strings import (
    lengths_to_bounds,
    get_byte_buffers,
    parent_indices,
    concat_ranges,
)

WORDS_PER_CALL = 200
# UTF-8 lead bytes of the non-ASCII whitespace characters.
SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenizer_file(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer, which never merges across the space before a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
            for token in added_tokens
        )
    )


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)
    )


class _Encoder:
    """Encodes one text at a time. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        encodings = (
            self.tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)[
                0
            ]
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.large_list(pa.uint32()),
        )

    def encode_chunks(self, chunks: list[pa.Array]) -> Iterator[pa.LargeListArray]:
        return map(self.encode, chunks)


class _WordEncoder(_Encoder):
    """Fast path for plain byte-level tokenizers: produces the same ids but encodes each distinct word only once."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self.tokenizer.get_added_tokens_decoder().items()
        }
        id_to_token = {
            token_id: token for token, token_id in self.tokenizer.get_vocab().items()
        } | added_tokens
        self.token_bytes = np.zeros(max(id_to_token) + 1, np.int16)
        self.token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        # Whitespace attaches to the preceding text when followed by more whitespace or an added token.
        self.unsafe_bytes = {
            *SPACE_LEAD_BYTES,
            *(content[0] for content in added_tokens.values()),
        }

    def _begins_word(
        self, first_byte: np.ndarray, second_byte: np.ndarray
    ) -> np.ndarray:
        """Return whether the text can be split before each byte pair without changing its tokenization."""
        is_word_start = ((first_byte == ord(" ")) | (first_byte == ord("\n"))) & (
            second_byte > ord(" ")
        )
        for unsafe_byte in self.unsafe_bytes:
            is_word_start &= second_byte != unsafe_byte
        return is_word_start

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode runs of concatenated words, then recover the word boundaries from token byte lengths."""
        data, bounds = get_byte_buffers(words)
        starts = bounds[:-1]
        continues_run = (np.diff(bounds) > 1) & self._begins_word(
            data[starts], data.take(starts + 1, mode="clip")
        )
        continues_run[::WORDS_PER_CALL] = False
        ids = self.encode(
            _to_string_array(data, np.append(starts[~continues_run], bounds[-1]))
        ).values
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                lengths_to_bounds(self.token_bytes[ids.to_numpy()]), bounds
            ),
            ids,
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, keeping leading spaces. Return the words and each text's word bounds."""
        data, bounds = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._begins_word(data[:-1], data[1:])
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        return _to_string_array(data, split_points), np.searchsorted(
            split_points, bounds
        )

    def encode_chunks(self, chunks: list[pa.Array]) -> Iterator[pa.LargeListArray]:
        words, word_bounds = zip(*map(self._split, chunks), strict=True)
        dict_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        encoded_vocab = self._encode_words(dict_array.dictionary)
        offset = 0
        for bounds in word_bounds:
            encoded = encoded_vocab.take(
                dict_array.indices[offset : offset + bounds[-1]]
            )
            yield pa.LargeListArray.from_arrays(
                encoded.offsets.take(bounds), encoded.values
            )
            offset += bounds[-1]


def _split_token_ids(
    doc_ids: np.ndarray,
    encoded: pa.LargeListArray,
    end_id: int,
    max_length: int,
    id_bytes: int,
) -> Columns:
    bounds = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id)
    if int(ids.max()) >= 256**id_bytes:
        raise ValueError(f"Token id {ids.max()} does not fit {id_bytes} bytes")
    ids = ids.astype(f"<u{id_bytes}", copy=False)
    doc_tokens = np.diff(bounds) + 1
    n_pieces = -(-doc_tokens // max_length)
    doc_idx = parent_indices(lengths_to_bounds(n_pieces))
    start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
    length = np.minimum(doc_tokens[doc_idx] - start, max_length)
    buffers = [
        None,
        pa.py_buffer(lengths_to_bounds(length) * id_bytes),
        pa.py_buffer(ids),
    ]
    packed = pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers)
    return {
        "doc_id": doc_ids[doc_idx],
        "start": start,
        "length": length,
        "doc_tokens": doc_tokens[doc_idx],
        "ids": packed,
    }


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    end_id: int = 1,
    id_bytes: int = 4,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split sequences longer than ``max_length``.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``,
    packed as little-endian integers of ``id_bytes`` bytes. Two bytes cover a vocabulary of up to 65,536 ids.
    The tokenizer file is read on the driver and shipped in the task closure.

    Null or empty text encodes to just ``end_id``. Rows with a null id are dropped; for duplicate ids, the greatest
    text is used. Other columns are ignored, and empty input produces no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    encoder_cls = (
        _WordEncoder
        if _supports_per_word_encoding(json.loads(tokenizer_json))
        else _Encoder
    )
    schema = arrow_schema(PIECE_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since Spark already uses every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(tokenizer_json)
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
            )
            split_points = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
            chunks = [
                batch[start:end]
                for start, end in pairwise([0, *split_points, len(batch)])
            ]
            for chunk, encoded in zip(
                chunks,
                encoder.encode_chunks([chunk["text"] for chunk in chunks]),
                strict=True,
            ):
                yield record_batch(
                    _split_token_ids(
                        chunk["doc_id"].to_numpy(),
                        encoded,
                        end_id,
                        max_length,
                        id_bytes,
                    ),
                    schema,
                )

    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    return with_bounded_batches(texts).mapInArrow(tokenize, PIECE_SCHEMA)
