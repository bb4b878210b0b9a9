"""HTTP GET and POST helpers that run on executors. Jobs take them as parameters, so either can be replaced."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

# Takes a URL and a timeout, and returns the status code and body. Raises if no response is received.
Fetch = Callable[[str, float], tuple[int, bytes]]


def _build_request(url: str, body: bytes | None = None) -> Request:
    # URLs come from untrusted feed data, so restrict the scheme to block access to local files on the executor.
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"Not a web address: {url}")
    return Request(url, body)


def http_get(url: str, timeout: float) -> tuple[int, bytes]:
    """Send a GET request and return the status code and body. HTTP error statuses are returned, not raised."""
    try:
        with urlopen(_build_request(url), timeout=timeout) as response:
            return response.status, response.read()
    except HTTPError as error:
        return error.code, error.read()


def post_json(
    url: str, payload: Mapping[str, Any], headers: Mapping[str, str], timeout: float
) -> dict:
    """POST ``payload`` as JSON and return the parsed response.

    Raises on an HTTP error status. ``headers`` are not forwarded on redirects.
    """
    request = _build_request(url, json.dumps(payload).encode())
    for name, value in {"Content-Type": "application/json", **headers}.items():
        request.add_unredirected_header(name, value)
    with urlopen(request, timeout=timeout) as response:
        return json.load(response)
