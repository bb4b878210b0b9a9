"""Model interfaces used by the jobs. Any matching callable works, but it must be picklable to run on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from numpy.typing import ArrayLike

# Takes texts and returns one vector per text, all of the same dimension.
Embedder = Callable[[Sequence[str]], ArrayLike]
# Takes a prompt and a token limit and returns the reply.
ChatModel = Callable[[str, int], str]


def describe_failure(error: Exception) -> str:
    """Format an exception from a failed external call for storage in an ``error`` column."""
    return f"{type(error).__name__}: {error}"
