"""Extract records from a log of HTTP requests to the paginated search API.

A pull requests offsets 0, 200, 400 and so on, checking its stop conditions after each page. This module
expresses those conditions as window functions over page summaries, so any number of pulls can be replayed
in parallel and no window holds a response body.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    lit,
    map_keys,
    map_values,
    map_zip_with,
    max_by,
    sequence,
    size,
    struct,
    to_json,
    try_element_at,
    try_variant_get,
    when,
)

from foliolake.functions.json_text import (
    integer_value,
    is_object,
    json_type,
    get_entries_as_text,
    get_object_entries,
    parse_object,
    string_value,
)
from foliolake.functions.numbers import sum_or_zero
from foliolake.operators.ranking import deduplicate
from foliolake.runtime import (
    can_broadcast,
    materialize_unless_small,
    repartition_if_small,
)

PROJECT_FEED = "projects"
DOCUMENT_FEED = "documents"


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination settings for a feed: page size, attempts per page, maximum offset and consecutive failed page limit.

    A page that reports no total ends the pull, unless the page is full and ``needs_total`` is false.
    """

    feed: str = PROJECT_FEED
    page_size: int = 200
    attempts: int = 4
    max_offset: int = 25_000
    dead_in_a_row: int = 3
    needs_total: bool = True

    @property
    def furthest_offset(self) -> int:
        """The highest offset a pull can request. It only goes past ``max_offset`` after failed pages."""
        return (
            self.max_offset // self.page_size + self.dead_in_a_row - 1
        ) * self.page_size


def parse_pages(attempts: DataFrame) -> DataFrame:
    """Parse HTTP 200 bodies that are a single strict JSON object into the variant ``page``; otherwise set ``error``."""
    status = col("http_status")
    error = (
        when(status.isNull(), "no response")
        .when(status != 200, concat(lit("status "), status.cast("string")))
        .when(col("page").isNull(), "invalid JSON")
    )
    parsed = repartition_if_small(attempts).withColumn(
        "page", when(status == 200, parse_object(col("body")))
    )
    return parsed.withColumn("error", error)


def _extract_entry_texts(field: str | None) -> Column:
    body, feed = col("body"), col("feed")
    if field:
        return get_entries_as_text(body, field)
    return (
        when(feed == PROJECT_FEED, get_entries_as_text(body, PROJECT_FEED))
        .when(feed == DOCUMENT_FEED, get_entries_as_text(body, DOCUMENT_FEED))
        .otherwise(get_entries_as_text(body, feed))
    )


def explode_records(
    pages: DataFrame, field: str | None = None, with_text: bool = False
) -> DataFrame:
    """Explode the entries under ``field`` of each valid page into ``record_key`` and the variant ``record``.

    ``pages`` holds request attempts, with or without ``parse_pages`` applied. ``field`` defaults to the
    page's feed name. ``with_text`` adds each entry as a JSON string in ``record_json``.
    """
    if "page" not in pages.columns:
        pages = parse_pages(pages)
    page = col("page")
    entries = (
        get_object_entries(page, f"$['{field}']")
        if field
        else get_object_entries(try_element_at(get_object_entries(page), col("feed")))
    )
    passthrough_columns = pages.drop("body", "page", "error").columns
    if not with_text:
        return pages.select(
            *passthrough_columns, explode(entries).alias("record_key", "record")
        )

    # Reparsing the page for its JSON text is several times faster than serializing every variant.
    entries_with_text = map_zip_with(
        entries,
        _extract_entry_texts(field),
        lambda _, record, text: struct(record.alias("record"), text.alias("text")),
    )
    record = col("entry.record")
    text = coalesce(
        when(is_object(record), col("entry.text")), to_json(record), lit("null")
    )
    exploded = pages.select(
        *passthrough_columns, explode(entries_with_text).alias("record_key", "entry")
    )
    return exploded.select(
        *passthrough_columns, "record_key", record, text.alias("record_json")
    )


def extract_object_records(
    pages: DataFrame, feed: str = PROJECT_FEED, with_text: bool = False
) -> DataFrame:
    """Return the entries of ``feed`` that are JSON objects."""
    return explode_records(pages.filter(col("feed") == feed), feed, with_text).filter(
        is_object(col("record"))
    )


def describe_records(pages: DataFrame) -> DataFrame:
    """Return each entry across all feeds as a JSON string, with its id and field count."""
    return explode_records(pages, with_text=True).select(
        "request_id",
        "feed",
        "record_key",
        string_value(try_variant_get("record", "$.id", "variant")).alias("record_id"),
        array_size(map_keys(get_object_entries(col("record")))).alias("n_fields"),
        col("record_json").alias("record"),
    )


def profile_field_types(pages: DataFrame, feed: str = PROJECT_FEED) -> DataFrame:
    """Profile each field and JSON type in a feed: counts, first and last seen times, and type conflicts."""
    field_types = (
        extract_object_records(pages, feed)
        .select(
            "pull_id",
            "fetched_at",
            explode(get_object_entries(col("record"))).alias("field", "value"),
        )
        .groupBy("field", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("n_records"),
            count_distinct("pull_id").alias("n_pulls"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    n_non_null_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("field")
    )
    return field_types.withColumn("conflicting", n_non_null_types > 1)


def _summarize_page_attempts(
    attempts: DataFrame, config: PaginationConfig
) -> DataFrame:
    """Summarize the first successful attempt per pull and reachable offset, or the error if none succeeded."""
    offset = col("page_offset")
    feed_attempts = attempts.filter(col("feed") == config.feed)
    is_valid_offset = offset.between(0, config.furthest_offset) & (
        offset % config.page_size == 0
    )
    eligible_attempts = feed_attempts.filter(
        is_valid_offset & (col("attempt") <= config.attempts)
    )
    entries = try_variant_get(
        "page", f"$['{config.feed}']", "map<string,struct<id:string>>"
    )
    n_entries = coalesce(array_size("entries"), lit(0))
    may_have_next_page = (n_entries >= config.page_size) & (not config.needs_total)
    fallback_total = when(may_have_next_page, offset + config.page_size + 1).otherwise(
        0
    )
    summaries = (
        parse_pages(eligible_attempts)
        .withColumn("entries", map_values(entries))
        .select(
            "pull_id",
            "page_offset",
            "attempt",
            "request_id",
            "error",
            coalesce(
                integer_value(try_variant_get("page", "$.total", "variant")),
                fallback_total,
            ).alias("total"),
            n_entries.alias("n_entries"),
            array_compact("entries")["id"].alias("record_ids"),
        )
    )
    # Every page past a pull's last logged offset counts as failed, so pagination stops within the failure limit.
    max_logged_offset = greatest(
        least(F.max(offset), lit(config.furthest_offset)), lit(0)
    )
    last_offset = least(
        max_logged_offset + config.dead_in_a_row * config.page_size,
        lit(config.furthest_offset),
    )
    exploded_offsets = explode(
        sequence(lit(0), col("last"), lit(config.page_size))
    ).alias("page_offset")
    pulls = feed_attempts.groupBy("pull_id").agg(last_offset.alias("last"))
    placeholders = pulls.select(
        "pull_id", exploded_offsets, lit("no attempt").alias("error")
    )
    dedup_order = [col("error").isNotNull(), asc_nulls_last("attempt"), "request_id"]
    return deduplicate(
        summaries.unionByName(placeholders, allowMissingColumns=True),
        ["pull_id", "page_offset"],
        dedup_order,
    )


def trace_pagination(
    attempts: DataFrame, config: PaginationConfig = PaginationConfig()
) -> DataFrame:
    """Replay pagination and return one row per pull and offset, up to and including the offset where it stops.

    ``outcome`` is ``kept``, ``empty`` or ``dead`` (failed, with an ``error``). A pull's final row has a
    ``stop_reason``: ``dead``, ``empty``, ``total`` or ``limit``. Each window partition holds one row per
    reachable offset, at most 128 by default, regardless of how many attempts were logged.
    """
    pull_window = Window.partitionBy("pull_id").orderBy("page_offset")
    is_failed = col("error").isNotNull()
    is_empty = col("n_entries") == 0
    recent_failures = count("error").over(
        pull_window.rowsBetween(1 - config.dead_in_a_row, 0)
    )
    next_offset = col("page_offset") + config.page_size
    stop_reason = (
        when(is_failed, when(recent_failures == config.dead_in_a_row, "dead"))
        .when(is_empty, "empty")
        .when(next_offset >= col("total"), "total")
        .when(next_offset > config.max_offset, "limit")
    )
    outcome = when(is_failed, "dead").when(is_empty, "empty").otherwise("kept")
    earlier_stops = count("stop_reason").over(
        pull_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _summarize_page_attempts(attempts, config)
        .withColumns({"outcome": outcome, "stop_reason": stop_reason})
        .withColumn("earlier_stops", earlier_stops)
        .filter("earlier_stops = 0")
        .drop("earlier_stops")
    )


def summarize_pull_completeness(trace: DataFrame) -> DataFrame:
    """Summarize ``trace_pagination`` per pull: page and record counts, reported total, last offset and stop reason."""
    is_accepted = col("outcome") == "kept"
    # The trace only contains pages within the pagination limits, which bounds the size of this list.
    distinct_ids = array_compact(array_distinct(flatten(collect_list("record_ids"))))
    return trace.groupBy("pull_id").agg(
        count_if(is_accepted).alias("pages_kept"),
        count("error").alias("dead_pages"),
        sum_or_zero(array_size("record_ids")).alias("records"),
        size(distinct_ids).cast("bigint").alias("distinct_ids"),
        max_by("total", when(is_accepted, col("page_offset"))).alias("announced_total"),
        F.max("page_offset").alias("last_offset"),
        F.max("stop_reason").alias("stop_reason"),
    )


def extract_accepted_records(
    attempts: DataFrame, trace: DataFrame, feed: str = PROJECT_FEED
) -> DataFrame:
    """Extract JSON object records from the pages accepted in ``trace``, without deduplicating.

    Most successful requests are accepted. If their ids are too large to broadcast, anti-join on the few
    rejected ids instead, to avoid shuffling the response bodies.
    """
    accepted_ids = trace.filter("outcome = 'kept'").select("request_id")
    successful_attempts = attempts.filter(
        (col("feed") == feed) & (col("http_status") == 200)
    ).dropna(subset="request_id")
    if can_broadcast(accepted_ids):
        pages = successful_attempts.join(accepted_ids, "request_id", "semi")
    else:
        rejected_ids = materialize_unless_small(
            successful_attempts.select("request_id").join(
                accepted_ids, "request_id", "anti"
            )
        )
        pages = successful_attempts.join(rejected_ids, "request_id", "anti")
    return extract_object_records(pages, feed, with_text=True)
