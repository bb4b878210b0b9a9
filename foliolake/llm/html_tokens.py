"""Tokenize an HTML page into block elements and text blocks, each identified by its path from the root."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
NAMING_ATTRIBUTE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
HIDING_ATTRIBUTE = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden\b|display\s*:\s*none""", re.IGNORECASE
)
OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in text extraction: non-text, prose, boilerplate and generic containers.
RAW_TAGS = frozenset("iframe noscript script style svg template textarea title".split())
PROSE_TAGS = frozenset(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td tfoot th thead
    tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select".split()
)
CONTAINER_TAGS = frozenset(
    "address article center details div fieldset form hgroup main section summary".split()
)
BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
# Keywords in a class, id or role attribute that usually indicate boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)


@dataclass(slots=True)
class Token:
    """An element, or a text block if ``tag`` is empty, with its statistics for one page or for all pages of a host.

    An element's character counts cover only its direct text blocks; ``new_chars`` counts duplicate blocks once.
    """

    token: int
    parent: int
    tag: str
    depth: int
    named: bool = False
    furniture: bool = False
    pages: int = 1
    occurrences: int = 0
    chars: int = 0
    link_chars: int = 0
    new_chars: int = 0
    equivalence_class: int | None = None


def token_id(parent_id: int, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent_id) >> 1


def _iter_tag_events(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(preceding_text, tag, is_end_tag, attributes)`` for each tag."""
    position = 0
    while match := MARKUP.search(html, position):
        closing_slash, tag, attributes = match.groups("")
        yield html[position : match.start()], (tag := tag.lower()), bool(
            closing_slash
        ), attributes
        position = match.end()
        if tag in RAW_TAGS and not closing_slash and not attributes.endswith("/"):
            end_match = re.compile(f"</{tag}", re.IGNORECASE).search(html, position)
            position = end_match.start() if end_match else len(html)
    yield html[position:], "hr", False, ""


class Page:
    """A parsed page: ``tokens`` in order of first appearance, and text ``blocks``. Tolerates malformed HTML."""

    def __init__(self, host: int, html: str) -> None:
        self._open = [Token(host, 0, "body", 0, occurrences=1)]
        self._open_tags: Counter[str] = Counter()
        self.tokens = {host: self._open[0]}
        self.blocks: list[tuple[Token, str]] = []

        parts, link_chars, in_link = [], 0, False
        for text, tag, is_end_tag, attributes in _iter_tag_events(html):
            if text:
                parts.append(
                    unescape(OVERLONG_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                link_chars += in_link * len(parts[-1])
            if tag in BLOCK_TAGS or tag == "hr":
                if parts:
                    self._add_block(" ".join("".join(parts).split()), link_chars)
                    parts, link_chars = [], 0
                if is_end_tag:
                    self._close(tag)
                elif tag != "hr":
                    self._start(tag, attributes)
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif tag == "br":
                parts.append(" ")

    def _add_block(self, text: str, link_chars: int) -> None:
        if not text:
            return
        element = self._open[-1]
        block_id = token_id(element.token, text)
        if block_id not in self.tokens:
            self.tokens[block_id] = Token(
                block_id, element.token, "", element.depth + 1, new_chars=len(text)
            )
            element.new_chars += len(text)
        self.tokens[block_id].occurrences += 1
        element.chars += len(text)
        element.link_chars += min(link_chars, len(text))
        self.blocks.append((self.tokens[block_id], text))

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        while (
            current_tag := self._open[-1].tag
        ) == "p" or current_tag in IMPLIED_END_TAGS.get(tag, "").split():
            self._close(current_tag)
        parent = self._open[-1]
        names = []
        is_boilerplate = tag in BOILERPLATE_TAGS and not (
            tag == "header" and self._open_tags["article"]
        )
        if attributes:
            names = (
                " ".join(map("".join, NAMING_ATTRIBUTE.findall(attributes)))
                .lower()
                .split()
            )
            words = re.findall("[a-z]+", " ".join(names))
            is_boilerplate |= not BOILERPLATE_KEYWORDS.isdisjoint(words) or bool(
                HIDING_ATTRIBUTE.search(attributes)
            )
        # Use only the first name and strip its numbers, since the rest tends to vary between pages.
        name = re.sub("[0-9]{2,}|[-_][0-9]", "", names[0]) if names else ""
        element_id = token_id(parent.token, f"\n{tag} {name} {is_boilerplate}")
        if element_id not in self.tokens:
            self.tokens[element_id] = Token(
                element_id,
                parent.token,
                tag,
                parent.depth + 1,
                bool(names),
                is_boilerplate,
            )
        self.tokens[element_id].occurrences += 1
        self._open.append(self.tokens[element_id])
        self._open_tags[tag] += 1
