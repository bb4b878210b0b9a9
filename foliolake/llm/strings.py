"""Vectorized string operations on batches of text, using flat NumPy arrays of characters, words and hashes.

Ragged arrays are stored as flat values plus offsets (``bounds``): list ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from unicodedata import category

import numpy as np
import pyarrow as pa

ASCII_SPACE = " \t\n\x0b\x0c\r"
# An odd multiplier, so that its powers are invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_bounds(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert list lengths to cumulative offsets, starting at zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each list."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_bounds(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the bounds of maximal runs of equal values. Runs never cross list boundaries."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of True values."""
    run_offsets = run_bounds(mask, bounds)
    run_indices = np.flatnonzero(mask[run_offsets[:-1]])
    return run_offsets[run_indices], run_offsets[run_indices + 1]


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes in an Arrow string or binary array, along with their bounds."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_struct_lists(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow ``list<struct>`` array from list bounds and flat field arrays."""
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(HASH_BASE)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one value to each sequence."""
    return mix64(
        hashes * np.uint64(HASH_BASE) + next_values.astype(np.uint64, copy=False)
    )


def is_visible(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in ASCII_SPACE


def is_wordlike(character: str) -> bool:
    """Return whether the character is a Unicode letter or combining mark."""
    return category(character)[0] in "LM"


@dataclass(frozen=True)
class Strings:
    """A batch of strings stored as a flat array of code points."""

    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str]) -> Strings:
        text_list = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        codes = np.frombuffer("".join(text_list).encode("utf-32-le"), np.uint32)
        return cls(codes, lengths_to_bounds([len(text) for text in text_list]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_list(self) -> list[str]:
        joined = self.codes.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_binary(self) -> pa.Array:
        """Return the strings as a UTF-32 Arrow binary array, without copying the data."""
        buffers = [None, pa.py_buffer(self.bounds * 4), pa.py_buffer(self.codes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def classify(
        self, classify_fn: Callable[[str], int], dtype: type = bool
    ) -> np.ndarray:
        """Map every character through ``classify_fn``, calling it once per distinct character."""
        counts = np.bincount(self.codes)
        distinct_codes = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_codes] = [
            classify_fn(chr(code)) for code in distinct_codes
        ]
        return lookup_table.take(self.codes)

    def translate(self, replace_fn: Callable[[str], str]) -> Strings:
        """Replace each character with the first character that ``replace_fn`` returns, preserving all offsets."""
        return Strings(
            self.classify(lambda character: ord(replace_fn(character)[0]), np.uint32),
            self.bounds,
        )

    def keep(self, mask: np.ndarray) -> Strings:
        """Filter each string to the characters selected by ``mask``."""
        return Strings(self.codes[mask], lengths_to_bounds(mask)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each string by summing the hashes of its (position, character) pairs."""
        positions = concat_ranges(np.zeros_like(self.lengths), self.lengths)
        prefix_sums = np.cumsum(mix64((positions << 21) + self.codes), dtype=np.uint64)
        return np.diff(
            np.concatenate((np.zeros(1, np.uint64), prefix_sums))[self.bounds]
        )

    def distinct(self) -> tuple[np.ndarray, Strings]:
        """Dictionary-encode the strings, returning the indices and the distinct values."""
        encoded = self.to_binary().dictionary_encode()
        _, offsets, data = encoded.dictionary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // 4
        return encoded.indices.to_numpy(), Strings(
            np.frombuffer(data or b"", np.uint32, bounds[-1]), bounds
        )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts: word ``ids`` into ``vocabulary``, and each word's start offset within its text."""

    ids: np.ndarray
    vocabulary: Strings
    bounds: np.ndarray
    starts: np.ndarray

    @classmethod
    def split(cls, texts: Strings, is_word_char: Callable[[str], bool]) -> Words:
        """Tokenize texts into maximal runs of characters that satisfy ``is_word_char``."""
        in_word = texts.classify(is_word_char)
        starts, ends = true_runs(in_word, texts.bounds)
        ids, vocabulary = Strings(
            texts.codes[in_word], lengths_to_bounds(ends - starts)
        ).distinct()
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(
            ids,
            vocabulary,
            bounds,
            starts - np.repeat(texts.bounds[:-1], np.diff(bounds)),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def lengths(self) -> np.ndarray:
        return self.vocabulary.lengths[self.ids]

    @property
    def ends(self) -> np.ndarray:
        return self.starts + self.lengths
