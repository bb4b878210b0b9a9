from __future__ import annotations

import json
import random
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

import pytest

from foliolake.operators.paging import (
    PaginationConfig,
    describe_records,
    profile_field_types,
    summarize_pull_completeness,
    trace_pagination,
)
from foliolake.plans.ingest import ingest_projects
from foliolake.queries.ingest import (
    API_PULL_COMPLETENESS_SQL,
    PAGE_ENTRIES_SQL,
    api_records_explode,
)
from foliolake.runtime import create_local_df
from foliolake.sources import tables
from foliolake.sources.feed import FeedClient, read_paged_api
from foliolake.sources.http import http_get
from foliolake.sources.inputs import input_path
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    data_dir,
    collect_dicts,
    run_sql,
    make_input_df,
    collect_tuples,
)


def page(*ids, total=10_000):
    return json.dumps({"total": total, "projects": {key: {"id": key} for key in ids}})


def attempts(spark, *rows):
    """Build a synthetic request log from rows of offset, body and optional column overrides."""
    defaults = {
        "pull_id": 1,
        "feed": "projects",
        "attempt": 1,
        "http_status": 200,
        "fetched_at": at("2026-06-01"),
    }
    records = [
        defaults
        | {"request_id": request_id, "page_offset": offset, "body": body}
        | dict(*overrides)
        for request_id, (offset, body, *overrides) in enumerate(rows)
    ]
    return make_input_df(spark, "api_pages", records)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        pytest.param(
            [(0, page("a")), (400, page("b", total="600"))],
            (2, 1, 2, 2, 600, 400, "total"),
            id="one dead",
        ),
        pytest.param(
            [(0, page("a")), (800, page("b"))],
            (1, 3, 1, 1, 10_000, 600, "dead"),
            id="three dead",
        ),
        pytest.param(
            [(0, page("a")), (200, page()), (400, page("b"))],
            (1, 0, 1, 1, 10_000, 200, "empty"),
            id="empty",
        ),
        pytest.param(
            [(0, '{"projects": [{"id": "a"}], "total": 900}')],
            (0, 0, 0, 0, None, 0, "empty"),
            id="a list",
        ),
        pytest.param(
            [(0, page("a", total=None)), (200, page("b"))],
            (1, 0, 1, 1, 0, 0, "total"),
            id="no total",
        ),
        pytest.param(
            [(0, page("a", total=900.0))],
            (1, 0, 1, 1, 0, 0, "total"),
            id="fractional total",
        ),
        pytest.param(
            [(0, '{"projects": {"a": 1, "b": null, "c": {}}}')],
            (1, 0, 1, 0, 0, 0, "total"),
            id="mixed",
        ),
        pytest.param(
            [(0, page("a")[:-1]), (200, page("b") + "x")],
            (0, 3, 0, 0, None, 400, "dead"),
            id="bad JSON",
        ),
        pytest.param(
            [(0, page("a"), {"attempt": 5}), (70, page("b"))],
            (0, 3, 0, 0, None, 400, "dead"),
            id="off grid",
        ),
    ],
)
def test_pagination_stop_conditions(spark, rows, expected):
    assert collect_tuples(
        summarize_pull_completeness(trace_pagination(attempts(spark, *rows)))
    ) == [(1, *expected)]


def test_failed_pages_defer_max_offset_check_to_next_accepted_page(spark):
    log_df = attempts(spark, (0, page("a")), (600, page("b")), (800, page("c")))
    trace_df = trace_pagination(log_df, PaginationConfig(max_offset=200)).orderBy(
        "page_offset"
    )
    assert collect_tuples(trace_df, "outcome", "stop_reason") == [
        ("kept", None),
        ("dead", None),
        ("dead", None),
        ("kept", "limit"),
    ]


def test_random_logs_match_sequential_pagination_in_sql(spark, tmp_path):
    rng, rows = random.Random(3), []
    for pull_id in range(150):
        for _ in range(rng.randrange(1, 30)):
            ids = rng.sample("abcdef", rng.choice([0, 1, 2, 2, 3, 3, 3]))
            body = rng.choice(
                [page(*ids, total=rng.choice([900, "1700", 5000, 5000]))] * 5
                + ["<html>", None]
            )
            attempt = rng.randint(1, 5)
            status = rng.choice([200] * 5 + [503, None])
            overrides = {"pull_id": pull_id, "attempt": attempt, "http_status": status}
            rows.append((200 * rng.randrange(9), body, overrides))
    log_df = attempts(spark, *rows)
    log_df.write.parquet(input_path(str(tmp_path), "api_pages"))
    assert_matches_sql(
        summarize_pull_completeness(trace_pagination(log_df)),
        str(tmp_path),
        API_PULL_COMPLETENESS_SQL,
    )


def test_exploded_records_parse_to_the_original_values(spark):
    expected = {}
    for entry in run_sql(data_dir("sf0.01"), PAGE_ENTRIES_SQL).to_pylist():
        record = json.loads(entry["record"])
        expected[entry["request_id"], entry["record_key"]] = (
            entry["feed"],
            record.get("id"),
            len(record),
            record,
        )
    rows = collect_dicts(api_records_explode(spark, data_dir("sf0.01")))
    assert len(rows) == len(expected)
    for row in rows:
        actual = (
            row["feed"],
            row["record_id"],
            row["n_fields"],
            json.loads(row["record"]),
        )
        assert actual == expected[row["request_id"], row["record_key"]]


def test_describe_records_includes_entries_of_any_json_type(spark):
    body = '{"projects": {"\\u0041": {"id": 7, "x": null}, "b": "{}", "c": null, "d": {"id": "a\\tb"}}}'
    log_df = attempts(
        spark,
        (0, body),
        (0, '{"projects": "{\\"a\\": {}}"}'),
        (0, '{"Projects": {"a": {}}}'),
    )
    assert_same_rows(
        collect_tuples(
            describe_records(log_df), "record_key", "record_id", "n_fields", "record"
        ),
        [
            ("A", None, 2, '{"id":7,"x":null}'),
            ("b", None, None, '"{}"'),
            ("c", None, None, "null"),
            ("d", "a\tb", 1, '{"id":"a\\tb"}'),
        ],
    )


def test_feed_name_with_special_characters_is_used_as_json_key(spark):
    log_df = attempts(
        spark,
        (0, json.dumps({"who's next?": {"a": {"id": "x"}}}), {"feed": "who's next?"}),
    )
    assert collect_tuples(
        describe_records(log_df), "record_key", "record_id", "record"
    ) == [("a", "x", '{"id":"x"}')]


def test_nulls_do_not_count_as_type_conflicts(spark):
    records = {
        "a": {"n": 1, "s": "1", "N": [1]},
        "b": {"n": "1", "s": None},
        "c": {"n": -0.5, "o": {}, "f": False},
    }
    field_types_df = profile_field_types(
        attempts(spark, (0, json.dumps({"projects": records})))
    )
    assert_same_rows(
        collect_tuples(
            field_types_df, "field", "json_type", "n_records", "conflicting"
        ),
        [
            ("n", "number", 2, True),
            ("n", "string", 1, True),
            ("s", "string", 1, False),
            ("s", "null", 1, False),
            ("N", "array", 1, False),
            ("o", "object", 1, False),
            ("f", "boolean", 1, False),
        ],
    )


def test_ingest_preserves_fields_logs_failed_offsets_and_overwrites_bronze(spark, lake):
    records = {
        "a": {"id": "a", "closingdate": "soon", "themes": [{"name": "x"}]},
        "b": {},
    }
    log_df = attempts(
        spark,
        (0, "", {"http_status": 503}),
        (200, page("later"), {"attempt": 3}),
        (200, json.dumps({"projects": records}), {"attempt": 2}),
    )
    ingest_projects(lake, log_df)
    bronze_df = ingest_projects(lake, log_df)
    expected = [("a", [{"name": "x"}], None, 200), (None, None, None, 200)]
    assert_same_rows(
        collect_tuples(bronze_df, "id", "themes", "status", "_page_offset"), expected
    )
    assert bronze_df.select("_ingested_at").distinct().count() == 1
    assert lake.metrics(tables.BRONZE) == {
        "rows": 2,
        "boardapprovaldate": 0,
        "closingdate": 1,
    }
    assert_same_rows(
        collect_tuples(lake.read(tables.PULL_PAGES), "page_offset", "error"),
        [(0, "status 503"), (200, None)],
    )
    assert spark.read.text(lake.area("landing"), recursiveFileLookup=True).count() == 2
    assert "themes" not in ingest_projects(lake, log_df, schema="id string").columns


@dataclass
class FakeFeed:
    """Fake API of 2,000 records. The URL path selects the failure mode, and each request is recorded in a file."""

    notes: Path

    def __call__(self, url, timeout):
        scenario = urlsplit(url).path.strip("/")
        offset = int(parse_qs(urlsplit(url).query)["os"][0])
        counter_path = self.notes / f"{scenario}-{offset}"
        with counter_path.open("a") as counter_file:
            counter_file.write("x")
        if scenario == "flaky" and offset == 0:
            raise TimeoutError
        if scenario == "flaky" and len(counter_path.read_text()) < 3:
            return 200, b"<html>"
        if scenario == "dying" and offset >= 400:
            return 500, b""
        return (
            200,
            page(
                f"P{offset}",
                total=1000 if scenario == "growing" and offset < 800 else 2000,
            ).encode(),
        )


def test_read_paged_api_retries_skips_failed_pages_and_stops(spark, tmp_path):
    urls = [
        f"https://feed.example/{scenario}?lang=en"
        for scenario in ("steady", "flaky", "dying", "growing")
    ]
    client = FeedClient(FakeFeed(tmp_path), look_ahead=5, pause=0, backoff=0)
    log_df = read_paged_api(
        create_local_df(spark, enumerate(urls), "pull_id bigint, url string"),
        client=client,
    )
    assert_same_rows(
        collect_tuples(
            summarize_pull_completeness(trace_pagination(log_df)),
            "pull_id",
            "pages_kept",
            "dead_pages",
            "stop_reason",
        ),
        [
            (0, 10, 0, "total"),
            (1, 9, 1, "total"),
            (2, 2, 3, "dead"),
            (3, 10, 0, "total"),
        ],
    )
    request_counts = {path.name: len(path.read_text()) for path in tmp_path.iterdir()}
    assert log_df.count() == sum(request_counts.values())
    assert (
        request_counts["steady-200"],
        request_counts["flaky-0"],
        request_counts["flaky-200"],
    ) == (1, 4, 3)
    assert "steady-2000" not in request_counts and "dying-1200" not in request_counts


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    page_attempts = list(
        FeedClient(lambda url, timeout: (503, b"")).try_page(
            "https://feed.example", 0, PaginationConfig()
        )
    )
    assert (len(page_attempts), delays) == (4, [0.5, 1, 2, 4])


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="web address"):
        http_get("file:///etc/hostname", 1)


def test_describe_records_preserves_numeric_precision(spark):
    record = '{"id":"a \\"1.5\\\\","huge":1e400,"fine":[-0.12345678901234567890123,7],"name":"2.50e3"}'
    assert collect_tuples(
        describe_records(attempts(spark, (0, f'{{"projects": {{"a": {record}}}}}'))),
        "record",
    ) == [(record,)]
