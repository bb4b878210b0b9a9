"""Deterministic offline models for dry runs and tests. They exercise the data flow, not answer quality."""

from __future__ import annotations

import json
import zlib
from collections.abc import Sequence

import numpy as np

from foliolake.functions.vectors import EMBEDDING_WIDTH
from foliolake.models import prompts

ECHO_LENGTH = 200
# Translation table that lowercases ASCII letters, keeps digits, and maps every other byte to a space.
TOKEN_BYTES = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


def _tokenize(text: str) -> list[bytes]:
    return text.encode().translate(TOKEN_BYTES).split()


def hashed_term_counts(texts: Sequence[str]) -> np.ndarray:
    """Embed texts by feature hashing: count lowercased ASCII tokens in buckets assigned by CRC-32."""
    vectors = np.zeros((len(texts), EMBEDDING_WIDTH), np.float32)
    for vector, text in zip(vectors, texts, strict=True):
        buckets = (
            np.fromiter(map(zlib.crc32, _tokenize(text)), np.int64) % EMBEDDING_WIDTH
        )
        vector[:] = np.bincount(buckets, minlength=EMBEDDING_WIDTH)
    return vectors


def repeat_context(prompt: str, max_tokens: int) -> str:
    """Return the prompt's full context as a stub chat response."""
    return prompt.partition(prompts.CONTEXT_HEADING)[2].rpartition(
        prompts.QUESTION_HEADING
    )[0]


def echo_context(prompt: str, max_tokens: int) -> str:
    """Return the first ``ECHO_LENGTH`` characters of the prompt's context as a stub chat response."""
    return repeat_context(prompt, max_tokens)[:ECHO_LENGTH]


def word_overlap_judge(prompt: str, max_tokens: int) -> str:
    """Grade an answer by its word overlap with the question (relevance) and the reference answer (correctness)."""
    case = prompt.removeprefix(prompts.JUDGE_PROMPT_PREFIX).removesuffix(
        prompts.JUDGE_PROMPT_SUFFIX
    )
    question, _, rest = case.removeprefix(prompts.CASE_QUESTION).partition(
        prompts.CASE_REFERENCE
    )
    reference, _, answer = rest.partition(prompts.CASE_ANSWER)

    def grade(expected: str) -> int:
        words = set(_tokenize(expected))
        return 1 + 4 * len(words & set(_tokenize(answer))) // max(len(words), 1)

    grades = {"relevance": grade(question), "correctness": grade(reference)}
    return json.dumps({**grades, "rationale": "Graded by word overlap."})
