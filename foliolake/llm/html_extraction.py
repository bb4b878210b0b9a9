"""Extract the main text of web pages by inferring a template per host layout (Arasu and Garcia-Molina, 2003).

Tokens that a template generates together occur equally often on every page. A layout's tokens are therefore grouped
into equivalence classes by occurrence vector. Classes that recur in a consistent order are nested into a template,
and the remaining text fills its slots.

A page's *skeleton* is its set of elements. Skeletons with the same article container form a *layout*. Within a
layout, skeletons that also have the same once-per-page containers share a *frame*.
"""

from __future__ import annotations

import json
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    lit,
    lower,
    max_by,
    regexp_extract,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from foliolake.llm.corpus import Columns, map_chunks, sanitize_text
from foliolake.llm.html_templates import (
    Template,
    deduce_template,
    likely_article,
    extract_main_text,
)
from foliolake.llm.html_tokens import PROSE_TAGS, Page, Token, token_id
from foliolake.operators.joins import lookup_join
from foliolake.runtime import materialize

# An equivalence class is valid if its tokens appear in the same order on at least this fraction of its pages.
MIN_ORDERED_RATIO = 0.9
# Minimum number of pages needed for a meaningful comparison.
MIN_PAGES = 5

TOKEN_ATTRIBUTES = ("parent", "tag", "depth", "named", "furniture")
TOKEN_METRICS = ("occurrences", "chars", "link_chars")
OCCURRENCE_SCHEMA = """
    host bigint, page bigint, skeleton bigint, place int, token bigint, parent bigint, tag string, depth int,
    named boolean, furniture boolean, occurrences bigint, chars bigint, link_chars bigint, new_chars bigint"""
TEMPLATE_SCHEMA = """
    skeleton bigint, is_frame boolean, pages bigint, article bigint, headlines array<bigint>, dropped array<bigint>"""


def _add_page_keys(pages: DataFrame) -> DataFrame:
    hostname = regexp_extract(
        lower(coalesce("url", lit(""))), "^(?:[a-z]+:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    host_hash = shiftrightunsigned(xxhash64(hostname), 1).alias("host")
    normalized_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        host_hash,
        sanitize_text("html").alias("text"),
    )
    return normalized_pages.withColumn("page", xxhash64("host", "text"))


def _extract_occurrences(batch: pa.RecordBatch) -> Columns:
    columns = (
        "host",
        "page",
        "skeleton",
        "place",
        "token",
        *TOKEN_ATTRIBUTES,
        *TOKEN_METRICS,
        "new_chars",
    )
    get_fields, rows = attrgetter(*columns[4:]), []
    for page in batch.to_pylist():
        tokens = Page(page["host"], page["text"]).tokens.values()
        skeleton = token_id(
            page["host"], str(sorted(token.token for token in tokens if token.tag))
        )
        rows += [
            (page["host"], page["page"], skeleton, position, *get_fields(token))
            for position, token in enumerate(tokens)
        ]
    return dict(zip(columns, map(list, zip(*rows, strict=True)), strict=True))


def _tokenize(pages: DataFrame) -> DataFrame:
    return materialize(
        map_chunks(
            _add_page_keys(pages).select("host", "page", "text"),
            _extract_occurrences,
            OCCURRENCE_SCHEMA,
        )
    )


def _skeleton_elements(occurrences: DataFrame) -> DataFrame:
    return materialize(
        occurrences.filter("tag != ''").select("skeleton", "token").distinct()
    )


def _aggregate_token_stats(
    occurrences: DataFrame, group_col: str, min_pages: int
) -> DataFrame:
    """Aggregate token metrics by ``group_col``, hashing occurrence vectors of tokens on ``min_pages`` pages or more."""
    page_count = count("*")
    vector_hash = xxhash64(group_col, page_count, F.sum(F.hash("page", "occurrences")))
    return occurrences.groupBy(group_col, "token", *TOKEN_ATTRIBUTES).agg(
        page_count.alias("pages"),
        when(page_count >= min_pages, vector_hash).alias("equivalence_class"),
        F.max("new_chars").alias("new_chars"),
        *(F.sum(name).alias(name) for name in TOKEN_METRICS),
    )


def _with_new_chars(
    tokens: DataFrame, token_stats: DataFrame, group_col: str
) -> DataFrame:
    text_by_parent = token_stats.filter("tag = ''").groupBy(
        group_col, col("parent").alias("token")
    )
    joined = tokens.drop("new_chars").join(
        text_by_parent.agg(F.sum("new_chars").alias("new_chars")),
        [group_col, "token"],
        "left",
    )
    return joined.fillna({"new_chars": 0})


def _anchor_element() -> Column:
    """Return the join key that matches an element to skeletons.

    Unnamed prose elements use their parent's id, so they count towards it even on pages that lack them.
    """
    return when(
        col("tag").isin(*sorted(PROSE_TAGS)) & ~col("named"), col("parent")
    ).otherwise(col("token"))


def _serialize_tokens() -> Column:
    token = struct(
        "token",
        *TOKEN_ATTRIBUTES,
        "pages",
        *TOKEN_METRICS,
        "new_chars",
        "equivalence_class",
    )
    return to_json(collect_list(token)).alias("tokens")


def _deserialize_tokens(batch: pa.RecordBatch) -> list[list[Token]]:
    return [
        [Token(**token) for token in json.loads(tokens_json)]
        for tokens_json in batch["tokens"].to_pylist()
    ]


def _select_article_elements(batch: pa.RecordBatch) -> Columns:
    article_ids = list(map(likely_article, _deserialize_tokens(batch)))
    return {
        "skeleton": batch["skeleton"],
        "frame": batch["frame"],
        "article": article_ids,
    }


def _assign_layouts(
    occurrences: DataFrame, elements: DataFrame, min_pages: int
) -> DataFrame:
    """Assign each skeleton to a ``layout``.

    A second row holds the skeleton's frame if that frame has at least ``min_pages`` pages and is not the only
    frame in the layout.
    """
    token_stats = _aggregate_token_stats(occurrences, "host", min_pages)
    element_stats = materialize(
        _with_new_chars(
            token_stats.filter("tag != ''"), token_stats, "host"
        ).withColumn("anchor", _anchor_element())
    )
    skeleton_tokens = lookup_join(
        elements.withColumnRenamed("token", "anchor"),
        element_stats,
        ["anchor"],
        "skeleton",
        "inner",
    )
    in_frame = expr(f"occurrences = pages AND pages >= {min_pages}") & ~col("tag").isin(
        *sorted(PROSE_TAGS)
    )
    frame_hash = bit_xor(when(in_frame, col("token"))).alias("frame")
    trees = skeleton_tokens.groupBy("skeleton").agg(frame_hash, _serialize_tokens())
    articles = map_chunks(
        trees,
        _select_article_elements,
        "skeleton bigint, frame bigint, article bigint",
        payload="tokens",
    )
    articles = materialize(
        articles.join(
            occurrences.filter("depth = 0").groupBy("skeleton").count(), "skeleton"
        )
    )

    # If too few pages share a skeleton's article container, fall back to the largest layout whose container it has.
    page_count = F.sum("count").alias("pages")
    containers = materialize(
        articles.groupBy(col("article").alias("token"))
        .agg(page_count)
        .filter(col("pages") >= min_pages)
    )
    candidates = lookup_join(elements, containers, ["token"], "skeleton", "inner").join(
        articles, "skeleton"
    )
    best_layout = max_by(
        "token", struct(col("token") == col("article"), "pages", "token")
    ).alias("layout")
    assignments = candidates.groupBy("skeleton", "frame", "count").agg(best_layout)
    assignments = materialize(
        assignments.withColumn("frame", xxhash64("layout", "frame"))
    )

    frames = assignments.groupBy("layout", "frame").agg(page_count)
    multi_frame_layouts = frames.groupBy("layout").count().filter("count > 1")
    eligible_frames = materialize(
        frames.filter(col("pages") >= min_pages)
        .join(multi_frame_layouts, "layout", "semi")
        .select("frame")
    )
    frame_assignments = lookup_join(
        assignments, eligible_frames, ["frame"], "skeleton", "semi"
    ).selectExpr("skeleton", "frame", "true")
    return materialize(
        assignments.selectExpr("skeleton", "layout", "false AS is_frame").union(
            frame_assignments
        )
    )


def _valid_classes(occurrences: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    classes = frequent_tokens.select("layout", "token", "equivalence_class")
    class_occurrences = lookup_join(
        occurrences, classes, ["layout", "token"], "page", "inner"
    )
    order_hash = xxhash64(sort_array(collect_set(struct("place", "token")))["token"])
    page_orderings = class_occurrences.groupBy("equivalence_class", "page").agg(
        order_hash.alias("order")
    )
    ordering_counts = (
        page_orderings.groupBy("equivalence_class", "order")
        .count()
        .groupBy("equivalence_class")
    )
    return ordering_counts.agg((F.max("count") / F.sum("count")).alias("share")).filter(
        col("share") >= MIN_ORDERED_RATIO
    )


def _template_tokens(occurrences: DataFrame, min_pages: int) -> DataFrame:
    """Return the tokens in each layout's valid equivalence classes, with their ``anchor`` element.

    A text token appears on exactly the pages that contain an element of its class. Text with no such element is
    never fixed text or part of a record, so it cannot affect the template.
    """
    token_stats = materialize(_aggregate_token_stats(occurrences, "layout", min_pages))
    frequent_tokens = materialize(
        _with_new_chars(
            token_stats.filter(col("pages") >= min_pages), token_stats, "layout"
        )
    )
    class_anchors = (
        frequent_tokens.filter("tag != ''")
        .groupBy("equivalence_class")
        .agg(F.min("token").alias("anchor"))
    )
    valid_anchors = class_anchors.join(
        _valid_classes(occurrences, frequent_tokens), "equivalence_class", "semi"
    )
    anchor = when(col("tag") == "", col("anchor")).otherwise(_anchor_element())
    return materialize(
        frequent_tokens.join(valid_anchors, "equivalence_class").withColumn(
            "anchor", anchor
        )
    )


def _build_templates(batch: pa.RecordBatch) -> Columns:
    templates = list(map(deduce_template, _deserialize_tokens(batch)))
    template_cols = {
        name: [template and getattr(template, name) for template in templates]
        for name in Template._fields
    }
    return {
        name: batch[name] for name in ("skeleton", "is_frame", "pages")
    } | template_cols


def _learn_from_occurrences(
    occurrences: DataFrame, elements: DataFrame, min_pages: int
) -> DataFrame:
    layouts = _assign_layouts(occurrences, elements, min_pages)
    tokens = _template_tokens(
        lookup_join(occurrences, layouts, ["skeleton"], "page", "inner"), min_pages
    )
    skeleton_anchors = elements.withColumnRenamed("token", "anchor").join(
        layouts, "skeleton"
    )
    skeleton_tokens = lookup_join(
        skeleton_anchors, tokens, ["layout", "anchor"], "skeleton", "inner"
    )
    trees = skeleton_tokens.groupBy("skeleton", "is_frame").agg(
        F.max("pages").alias("pages"), _serialize_tokens()
    )
    templates = materialize(
        map_chunks(trees, _build_templates, TEMPLATE_SCHEMA, payload="tokens").filter(
            "article IS NOT NULL"
        )
    )

    # The layout's template locates the article most reliably; a frame's template also drops frame-specific notices.
    frame_templates = templates.filter("is_frame").select(
        "skeleton", "article", col("dropped").alias("also")
    )
    merged = templates.filter("NOT is_frame").join(
        frame_templates, ["skeleton", "article"], "left"
    )
    dropped_ids = coalesce(array_union("dropped", "also"), "dropped").alias("dropped")
    return materialize(
        merged.select("skeleton", "pages", "article", "headlines", dropped_ids)
    )


def learn_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Learn a template for every layout with at least ``min_pages`` pages, regardless of its share of the host.

    Token statistics are aggregated per layout across the cluster. A template is stored as one row per skeleton, built
    from the layout's statistics for that skeleton's tokens, so per-task data scales with page size, not host size.
    """
    occurrences = _tokenize(pages)
    return _learn_from_occurrences(
        occurrences, _skeleton_elements(occurrences), min_pages
    )


def _match_templates(elements: DataFrame, templates: DataFrame) -> DataFrame:
    """Extend ``templates`` to each unseen skeleton, using the largest layout whose article container it has."""
    unmatched_elements = elements.join(templates, "skeleton", "anti")
    sort_key = struct("pages", size("dropped"), "skeleton")
    best_template = max_by(struct("pages", *Template._fields), sort_key).alias(
        "template"
    )
    container_templates = materialize(
        templates.groupBy(col("article").alias("token")).agg(best_template)
    )
    candidates = lookup_join(
        unmatched_elements, container_templates, ["token"], "skeleton", "inner"
    )
    best_matches = materialize(
        candidates.groupBy("skeleton")
        .agg(F.max("template").alias("best"))
        .select("skeleton", "best.*")
    )

    dropped_tokens = materialize(
        templates.select("article", explode("dropped").alias("token")).distinct()
    )
    assigned_elements = unmatched_elements.join(
        best_matches.select("skeleton", "article"), "skeleton"
    )
    dropped_by_skeleton = lookup_join(
        assigned_elements, dropped_tokens, ["article", "token"], "skeleton", "semi"
    ).groupBy("skeleton")
    merged = best_matches.join(
        dropped_by_skeleton.agg(collect_list("token").alias("also")), "skeleton", "left"
    )
    dropped_ids = coalesce(array_union("dropped", "also"), "dropped")
    return materialize(
        templates.unionByName(merged.withColumn("dropped", dropped_ids).drop("also"))
    )


def _extract_article_batch(batch: pa.RecordBatch) -> Columns:
    texts = []
    for page in batch.to_pylist():
        template = (
            Template(*(page[name] for name in Template._fields))
            if page["article"] is not None
            else None
        )
        texts.append(extract_main_text(Page(page["host"], page["text"]), template))
    return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}


def extract_articles(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and article ``text``. Templates are learned from ``pages`` if omitted.

    Text blocks have their character references decoded and their whitespace collapsed, and are separated by a blank
    line. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.

    Null or empty ``html`` yields empty text, and pages without a ``url`` are treated as one host. Every input row
    produces one output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input yields an empty result.
    """
    occurrences = _tokenize(pages)
    elements = _skeleton_elements(occurrences)
    if templates is None:
        templates = _learn_from_occurrences(occurrences, elements, MIN_PAGES)
    else:
        templates = _match_templates(elements, templates)
    skeletons = materialize(
        occurrences.filter("depth = 0").select("page", "skeleton").distinct()
    )
    keyed_pages = _add_page_keys(pages).withColumn("row", F.hash("page_id", "url"))
    pages_with_templates = lookup_join(
        lookup_join(keyed_pages, skeletons, ["page"], "row"),
        templates,
        ["skeleton"],
        "row",
    )
    return map_chunks(
        pages_with_templates,
        _extract_article_batch,
        "page_id bigint, url string, text string",
    )
