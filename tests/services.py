"""Fake model service for testing the hosted model clients."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from foliolake.models import prompts
from foliolake.models.standins import (
    echo_context,
    hashed_term_counts,
    word_overlap_judge,
)


def offline_service(
    url: str, request: Mapping[str, Any], headers: Mapping[str, str], timeout: float
) -> dict:
    """Fake the hosted clients' transport by returning stub model responses in their wire format."""
    if "input" in request:
        vectors = hashed_term_counts(request["input"]).tolist()
        return {
            "data": [
                {"index": index, "embedding": vector}
                for index, vector in enumerate(vectors)
            ]
        }
    prompt = request["messages"][-1]["content"]
    model = (
        word_overlap_judge
        if prompt.startswith(prompts.JUDGE_PROMPT_PREFIX)
        else echo_context
    )
    return {
        "choices": [
            {
                "message": {
                    "role": "assistant",
                    "content": model(prompt, request["max_tokens"]),
                }
            }
        ]
    }
