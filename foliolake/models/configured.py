"""Build model clients from the ``spark.foliolake.<role>.url`` and ``spark.foliolake.<role>.model`` session settings.

The roles are ``embedding``, ``chat`` and ``judge``. A missing URL raises an error unless the caller enables
``offline``, in which case a stub model replaces the client.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from foliolake.models.hosted import HostedChat, HostedEmbedder
from foliolake.models.standins import (
    echo_context,
    hashed_term_counts,
    word_overlap_judge,
)

log = logging.getLogger(__name__)

OFFLINE_MODEL_NAME = "offline-stand-in"


class MissingEndpointError(LookupError):
    """Raised when the session has no endpoint configured for a role."""


@dataclass(frozen=True)
class OfflineModel:
    """Wraps an offline model with a name that distinguishes its results from a hosted model's."""

    model: Callable[..., Any]
    name: str = OFFLINE_MODEL_NAME

    def __call__(self, *args: Any) -> Any:
        return self.model(*args)


def _resolve_endpoint(
    spark: SparkSession, role: str, offline: bool
) -> dict[str, Any] | None:
    prefix = f"spark.foliolake.{role}"
    if url := spark.conf.get(f"{prefix}.url", None):
        return {"url": url, "model": spark.conf.get(f"{prefix}.model", None)}
    if not offline:
        raise MissingEndpointError(f"Set {prefix}.url, or ask for offline stand-ins")
    log.warning(
        "%s.url is not set, so an offline stand-in takes the model's place", prefix
    )
    return None


def configured_embedder(
    spark: SparkSession, offline: bool = False
) -> HostedEmbedder | OfflineModel:
    """Return the embedding model configured for the session."""
    endpoint = _resolve_endpoint(spark, "embedding", offline)
    return HostedEmbedder(**endpoint) if endpoint else OfflineModel(hashed_term_counts)


def configured_chat(
    spark: SparkSession, role: str = "chat", offline: bool = False
) -> HostedChat | OfflineModel:
    """Return the chat model configured for answering questions, or for grading if ``role="judge"``."""
    endpoint = _resolve_endpoint(spark, role, offline)
    return (
        HostedChat(**endpoint)
        if endpoint
        else OfflineModel(word_overlap_judge if role == "judge" else echo_context)
    )
