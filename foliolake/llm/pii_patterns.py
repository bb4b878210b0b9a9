"""High-confidence PII detection using regular expressions and checksums. All searches run in linear time."""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits

# (start, end, kind)
Span = tuple[int, int, str]

PATTERN_KINDS = ("email", "ip", "card", "phone")
MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
CARD_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> list[int]:
    return [int(character) for character in text if character in digits]


def passes_luhn(card_digits: list[int]) -> bool:
    """Return whether the digits have a valid Luhn checksum."""
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching the domain and extending left, which avoids a match attempt at every word."""
    cursor = 0
    for domain_match in MAIL_DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain_match.start()].rstrip(MAILBOX_CHARACTERS)
        )
        cursor = domain_match.start()
        if start < domain_match.start():
            cursor = domain_match.end()
            yield start, domain_match.end(), "email"


def pattern_spans(text: str) -> Iterator[Span]:
    """For each PII kind, yield the leftmost non-overlapping matches that pass validation."""
    yield from _find_emails(text)
    if not any(digit in text for digit in digits):
        return
    for match in IP_ADDRESS.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield *match.span(), "ip"
    for match in CARD_NUMBER.finditer(text):
        if 14 <= len(card_digits := _digits(match[0])) <= 19 and passes_luhn(
            card_digits
        ):
            yield *match.span(), "card"
    for match in PHONE_NUMBER.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            yield *match.span(), "phone"
