"""Clients for models served through the common ``embeddings`` and ``chat/completions`` JSON APIs."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.error import HTTPError, URLError
from urllib.parse import urlsplit

from foliolake.sources.http import post_json

# Takes a URL, request payload, headers and timeout, and returns the decoded response.
Transport = Callable[
    [str, Mapping[str, Any], Mapping[str, str], float], Mapping[str, Any]
]

# HTTP status codes that indicate an overloaded or unavailable service rather than a bad request.
RETRYABLE_STATUSES = (429, 502, 503, 504)


@dataclass(frozen=True)
class HostedModel:
    """Base endpoint client. Executors read the API token from their environment, keeping it out of plans and logs.

    Transient failures are retried, and ``ConnectionError`` is raised after ``attempts`` total tries. Exponential
    backoff starts at about ``backoff`` seconds, with jitter so that concurrent tasks don't all retry at once.
    """

    url: str
    model: str | None = None
    token_variable: str = "FOLIOLAKE_API_TOKEN"
    timeout: float = 120
    attempts: int = 3
    backoff: float = 1.0
    transport: Transport = post_json

    @property
    def name(self) -> str:
        """The model name, or the endpoint's hostname if no model is set."""
        return self.model or urlsplit(self.url).hostname or ""

    def _send(self, request: Mapping[str, Any]) -> Mapping[str, Any]:
        token = os.environ.get(self.token_variable)
        headers = {"Authorization": f"Bearer {token}"} if token else {}
        payload = {**request, "model": self.model} if self.model else request
        last_error = None
        for attempt in range(self.attempts):
            if last_error:
                time.sleep(
                    self.backoff * 2 ** (attempt - 1) * random.uniform(0.75, 1.25)
                )
            try:
                return self.transport(self.url, payload, headers, self.timeout)
            except (URLError, ConnectionError) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in RETRYABLE_STATUSES
                ):
                    raise
                last_error = error
        raise ConnectionError(f"{self.name} is unavailable: {last_error}")


class HostedEmbedder(HostedModel):
    """An embedder that sends each batch of texts as one request."""

    def __call__(self, texts: Sequence[str]) -> list[list[float]]:
        items = self._send({"input": list(texts)})["data"]
        return [
            item["embedding"]
            for item in sorted(items, key=lambda item: item.get("index", 0))
        ]


class HostedChat(HostedModel):
    """A chat model that sends the prompt as a single user message and returns the first choice."""

    def __call__(self, prompt: str, max_tokens: int) -> str:
        message = {"role": "user", "content": prompt}
        first_choice = self._send({"messages": [message], "max_tokens": max_tokens})[
            "choices"
        ][0]
        return first_choice["message"]["content"]
