"""Build a template from a layout's equivalence classes and identify the slots that contain the article."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

from foliolake.llm.html_tokens import BOILERPLATE_TAGS, PROSE_TAGS, Page, Token

# A slot is treated as navigation if links make up more than this fraction of its text.
LINK_DENSITY_THRESHOLD = 0.8
# A slot is rotating boilerplate, such as ads, if its novelty ratio is below this fraction of the article's.
BOILERPLATE_NOVELTY_THRESHOLD = 0.25
# A class that repeats within a page and has at least this many tokens is a record list, such as comments or teasers.
RECORD_TOKENS = 3
# Records that contain at least this fraction of the article's text are sections of the article itself.
ARTICLE_RATIO_THRESHOLD = 0.8
# Article score multipliers for text in an <article>, under a headline, or in a list.
ARTICLE_WEIGHT = 8
HEADLINE_WEIGHT = 4
LIST_WEIGHT = 0.25


class Template(NamedTuple):
    """Extraction rules: keep text under ``article`` and ``headlines``, except ``dropped`` tokens and their subtrees."""

    article: int
    headlines: list[int]
    dropped: list[int]


class _TokenTree:
    """The tokens reachable from the root, ordered parents first. Tokens whose parent is missing are excluded."""

    def __init__(self, tokens: Iterable[Token]) -> None:
        self.nodes: dict[int, Token] = {}
        for node in sorted(tokens, key=lambda token: (token.depth, token.token)):
            if not node.depth or node.parent in self.nodes:
                self.nodes[node.token] = node
        self.elements = [node for node in self.nodes.values() if node.tag]
        self.parents = {node.parent for node in self.elements}
        class_ids = (node.equivalence_class for node in self.nodes.values())
        self.class_sizes = Counter(
            class_id for class_id in class_ids if class_id is not None
        )

        self.titled: set[int] = set()
        for node in reversed(self.elements):
            if node.tag in ("h1", "main") or node.token in self.titled:
                self.titled |= {node.token, node.parent}
        # A name such as "has-sidebar" on an ancestor of the headline does not make that container boilerplate.
        self.muted: set[int] = set()
        for node in self.elements:
            maybe_boilerplate = node.furniture or node.tag == "form"
            if node.parent in self.muted or (
                maybe_boilerplate
                and (node.tag in BOILERPLATE_TAGS or node.token not in self.titled)
            ):
                self.muted.add(node.token)

    def lineage(self, node: Token) -> Iterator[Token]:
        """Yield a token followed by its ancestors."""
        yield node
        while node.depth:
            yield (node := self.nodes[node.parent])

    def below(self, root: Token) -> list[Token]:
        """Return ``root`` and its descendant elements, excluding boilerplate."""
        subtree = {root.token: root}
        for node in self.elements:
            if node.parent in subtree and node.token not in self.muted:
                subtree[node.token] = node
        return list(subtree.values())

    def is_fixed_text(self, text_node: Token) -> bool:
        """Return whether the text is part of the template: it is frequent and in an ancestor's equivalence class."""
        parent = self.nodes[text_node.parent]
        layout_pages = self.elements[0].pages
        if text_node.equivalence_class is None or (
            2 * text_node.pages < layout_pages and not parent.named
        ):
            return False
        return any(
            element.equivalence_class == text_node.equivalence_class
            for element in self.lineage(parent)
        )

    def is_record(self, element: Token) -> bool:
        """Return whether this is a named container that repeats within a page with other tokens of its class."""
        is_repeated = (
            element.named
            and element.tag in ("div", "li", "article")
            and element.occurrences > element.pages
        )
        return (
            is_repeated and self.class_sizes[element.equivalence_class] >= RECORD_TOKENS
        )

    def is_filler(self, slot: Token, article_novelty: float) -> bool:
        """Return whether this is a leaf slot that mostly contains links or repeated boilerplate text."""
        is_container = slot.named or slot.tag == "div"
        is_boilerplate = _novelty_ratio(
            [slot]
        ) < BOILERPLATE_NOVELTY_THRESHOLD * article_novelty and (
            is_container or slot.tag == "h1"
        )
        is_link_dense = (
            slot.link_chars > LINK_DENSITY_THRESHOLD * slot.chars
            and (is_container or slot.tag == "li")
            and slot.tag != "h1"
        )
        return (is_boilerplate or is_link_dense) and slot.token not in self.parents

    def article(self) -> Token:
        """Select the article element by scoring once-per-page containers on their unique, non-link text."""
        container_by_id: dict[int, Token] = {}
        list_member_ids: set[int] = set()
        scores: Counter[int] = Counter()
        for node in self.elements:
            is_prose = node.tag in PROSE_TAGS and not (node.tag == "td" and node.named)
            if node.parent in list_member_ids or (
                node.occurrences > node.pages and not is_prose
            ):
                list_member_ids.add(node.token)
            inherits_container = node.depth and (
                is_prose
                or node.token in list_member_ids
                or container_by_id[node.parent].tag == "article"
            )
            container = container_by_id[node.token] = (
                container_by_id[node.parent] if inherits_container else node
            )
            if node.token not in self.muted:
                weight = (
                    ARTICLE_WEIGHT
                    if container.tag == "article"
                    else LIST_WEIGHT if node.token in list_member_ids else 1
                )
                weight *= (
                    HEADLINE_WEIGHT
                    if container.depth and container.token in self.titled
                    else 1
                )
                scores[container.token] += (
                    weight * node.new_chars * (1 - node.link_chars / max(node.chars, 1))
                )
        best = self.nodes[scores.most_common(1)[0][0]]
        h1_container_ids = {
            container_by_id[node.token].token
            for node in self.elements
            if node.tag == "h1"
        }
        return next(
            (
                container
                for container in self.lineage(best)
                if container.depth and container.token in h1_container_ids
            ),
            best,
        )


def _novelty_ratio(slots: Iterable[Token]) -> float:
    new_chars, total_chars = map(
        sum, zip(*((slot.new_chars, slot.chars) for slot in slots), strict=True)
    )
    return new_chars / total_chars if total_chars else 1.0


def likely_article(elements: Iterable[Token]) -> int:
    """Return the article container's id, averaging scores per page so that rare and common layouts count equally."""
    return (
        _TokenTree(
            replace(node, new_chars=node.new_chars / node.pages) for node in elements
        )
        .article()
        .token
    )


def deduce_template(tokens: Iterable[Token]) -> Template | None:
    """Infer a template from the valid classes' ``tokens``. Return None if there is no root or pages are duplicates."""
    tree = _TokenTree(tokens)
    if not tree.nodes:
        return None
    article = tree.article()
    page_count = tree.elements[0].pages
    slots = tree.below(article)
    novelty = _novelty_ratio(slots)
    article_chars = sum(slot.chars for slot in slots)
    n_distinct_articles = round(novelty * article.pages)
    if page_count > 1 and n_distinct_articles < 2:
        return None

    def should_drop(node: Token) -> bool:
        if not node.tag:
            return tree.is_fixed_text(node)
        if tree.is_record(node):
            return (
                sum(slot.chars for slot in tree.below(node))
                < ARTICLE_RATIO_THRESHOLD * article_chars
            )
        return tree.is_filler(node, novelty)

    article_path_ids = {node.token for node in tree.lineage(article)}
    dropped_ids = {
        node.token
        for node in tree.nodes.values()
        if node.token not in article_path_ids and should_drop(node)
    }
    headline_ids = [
        node.token
        for node in tree.elements
        if node.tag == "h1" and 2 * node.link_chars < node.chars
    ]
    return Template(
        article.token,
        [] if article.token in tree.titled else headline_ids,
        sorted(dropped_ids),
    )


def extract_main_text(page: Page, template: Template | None) -> str:
    """Extract a page's article text. If the template is missing or does not match, infer one from the page alone."""
    dropped_ids = _TokenTree(page.tokens.values()).muted | set(
        template.dropped if template else ()
    )
    if template is None or template.article not in page.tokens:
        template = deduce_template(
            token for token in page.tokens.values() if token.token not in dropped_ids
        )
        dropped_ids.update(template.dropped)
    root_ids = {template.article, *template.headlines}
    content_ids = set()
    for token in page.tokens.values():
        if token.token not in dropped_ids and (
            token.token in root_ids or token.parent in content_ids
        ):
            content_ids.add(token.token)
    return "\n\n".join(
        text for token, text in page.blocks if token.token in content_ids
    )
