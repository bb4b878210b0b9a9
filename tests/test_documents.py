from __future__ import annotations

import json
import math
import re
import sys
from urllib.parse import parse_qsl, urlsplit

import numpy as np
import pytest

from foliolake.models.configured import configured_embedder
from foliolake.models.hosted import HostedEmbedder, HostedModel
from foliolake.models.standins import hashed_term_counts
from foliolake.operators.documents import (
    compare_chunk_sizes,
    extract_text,
    list_documents,
    make_python_extractor,
)
from foliolake.operators.embedding import embed_text, l2_normalize, parse_vectors
from foliolake.plans import indexing
from foliolake.plans.indexing import (
    build_report_index,
    index_stored_reports,
    record_downloads,
    reembed_index,
    repair_index,
    report_chunks,
    sync_index,
)
from foliolake.queries.reports import chunk_embedding, hosted_chunk_embedding
from foliolake.runtime import create_local_df
from foliolake.sources import tables
from foliolake.sources.feed import FeedClient
from foliolake.sources.lakehouse import Lakehouse
from foliolake.sources.origins import ReportSource
from foliolake.sources.pdf import create_pdf_extractor
from tests.services import offline_service
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    collect_dicts,
    make_downloads_df,
    read_input_rows,
    make_input_df,
    compute_term_counts,
    collect_tuples,
)


def make_search_pages(spark, *listings):
    """Build one synthetic search response page per listing, ordered from oldest to newest."""
    defaults = {"feed": "documents", "http_status": 200, "fetched_at": at("2026-06-01")}
    bodies = [
        json.dumps({"documents": listing | {"facets": {}}}) for listing in listings
    ]
    return make_input_df(
        spark,
        "api_pages",
        [defaults | {"request_id": i, "body": body} for i, body in enumerate(bodies)],
    )


def make_search_hit(url, project_id="P1"):
    return {"pdfurl": url, "projectid": project_id}


def refusing_embedder(texts):
    raise ConnectionError("the model was called")


def picky_embedder(texts):
    if any("poison" in text for text in texts):
        raise ValueError("refused")
    return hashed_term_counts(texts)


def test_list_documents_filters_invalid_hits_before_deduplication(spark):
    older_hits = {
        "a": make_search_hit("old"),
        "b": make_search_hit("kept"),
        "c": make_search_hit("u", "unknown"),
        "d": make_search_hit("u", None),
        "e": make_search_hit("u", ""),
    }
    documents_df = list_documents(
        make_search_pages(
            spark, older_hits, {"a": make_search_hit("new"), "b": make_search_hit("")}
        )
    )
    assert_same_rows(
        collect_tuples(documents_df, "doc_id", "pdfurl"),
        [("a", "new"), ("b", "kept"), ("e", "u")],
    )


@pytest.mark.parametrize("in_python", [False, True])
def test_extraction_outcomes(spark, in_python):
    # Intentionally invalid UTF-8: an illegal byte, a truncated sequence, an encoded surrogate and an overlong encoding.
    invalid_utf8 = [b"a\xff", b"a\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf"]
    contents = [b" a\f\fb ", b"", b" \f", None, *invalid_utf8]
    files_df = create_local_df(
        spark, [(content,) for content in contents], "content binary"
    )
    extractor_args = (
        [make_python_extractor(lambda content: content.decode().split("\f"))]
        if in_python
        else []
    )
    assert collect_tuples(
        extract_text(files_df, *extractor_args), "outcome", "n_pages", "n_chars", "text"
    ) == [
        ("ok", 3, 3, "a b"),
        ("empty", 1, 0, ""),
        ("empty", 2, 0, ""),
        ("not_downloaded", None, None, None),
        *[("unreadable", None, None, None)] * len(invalid_utf8),
    ]


def test_chunks_reconstruct_latest_document_version(spark):
    text = "".join(chr(0x1F600 + i % 50) for i in range(2601))
    versions = [
        ("a", 1, b"older"),
        ("a", 2, text.encode()),
        ("a", 3, None),
        ("b", 1, b"fine"),
        ("b", 2, b"\xff"),
    ]
    files_df = make_downloads_df(spark, *versions)
    chunks = sorted(collect_tuples(report_chunks(files_df), "chunk_id", "text"))
    assert [(chunk_id, len(chunk)) for chunk_id, chunk in chunks] == [
        ("a_0", 1500),
        ("a_1", 1301),
        ("a_2", 1),
    ]
    assert "".join(chunk[:1300] for _, chunk in chunks) == text


def test_sentence_spanning_chunk_boundary_counts_as_split(spark):
    texts = [("fits", "abcd. ef? ghijklmn!"), ("cut", "abcd. efghi. j")]
    comparison_df = compare_chunk_sizes(
        create_local_df(spark, texts, "doc_id string, text string"), [11], overlap=3
    )
    assert collect_tuples(comparison_df) == [
        ("fits", 11, 3, 25, 3, 0),
        ("cut", 11, 2, 17, 3, 1),
    ]


def test_missing_pdf_library_raises_instead_of_marking_file_unreadable(
    spark, monkeypatch
):
    monkeypatch.setitem(sys.modules, "pypdf", None)
    with pytest.raises(ModuleNotFoundError, match="needs pypdf"):
        create_pdf_extractor()
    failing_extractor = make_python_extractor(
        lambda content: __import__("no_such_reader")
    )
    with pytest.raises(Exception, match="no_such_reader"):
        extract_text(
            create_local_df(spark, [(b"",)], "content binary"), failing_extractor
        ).collect()


def test_offline_embeddings_match_hashed_term_counts(spark):
    texts = {
        row["chunk_id"]: row["text"]
        for row in read_input_rows(data_dir("sf0.01"), "chunk_vectors")
    }
    vectors = dict(
        collect_tuples(
            chunk_embedding(spark, data_dir("sf0.01")), "chunk_id", "embedding"
        )
    )
    assert vectors == {
        chunk_id: compute_term_counts(text) for chunk_id, text in texts.items()
    }
    edge_cases = ["", "?!", "Na\xefve na\xefVE x_1", "\N{KELVIN SIGN}elvin"]
    assert hashed_term_counts(edge_cases).tolist() == [
        compute_term_counts(text) for text in edge_cases
    ]


def test_offline_embedder_sends_no_requests(spark, monkeypatch):
    expected = HostedEmbedder("", transport=offline_service)(["roads and ports"])
    monkeypatch.setattr(
        HostedModel, "_send", lambda *_: pytest.fail("A request was sent")
    )
    assert np.array_equal(
        configured_embedder(spark, offline=True)(["roads and ports"]), expected
    )


def test_hosted_embedding_reports_offline_model_when_no_service_is_configured(spark):
    rows = collect_dicts(hosted_chunk_embedding(spark, data_dir("sf0.001")))
    assert {(row["kind"], row["dims"], row["error"], row["model"]) for row in rows} == {
        (kind, 1024, None, "offline-stand-in") for kind in ("chunk", "question")
    }


def test_embedding_failures_are_isolated_per_row(spark):
    texts = [f"text {i}" for i in range(200)] + ["poison", None]
    rows = collect_dicts(
        embed_text(
            create_local_df(spark, [(text,) for text in texts], "text string"),
            picky_embedder,
        )
    )
    embeddings = {row["text"]: row["embedding"] for row in rows if not row["error"]}
    assert embeddings == {text: compute_term_counts(text) for text in texts[:200]}
    assert {(row["text"], row["embedding"]) for row in rows if row["error"]} == {
        ("poison", None),
        (None, None),
    }


def test_embedding_shape_mismatch_marks_rows_as_failed(spark):
    [row] = collect_dicts(
        embed_text(
            create_local_df(spark, [("a",)], "text string"),
            lambda texts: [[1.0], [2.0]],
        )
    )
    assert row["embedding"] is None and "shape" in row["error"]


def test_vector_text_is_parsed_and_never_evaluated(spark):
    valid = {
        "[0.5, -1.25]": [0.5, -1.25],
        " [] ": [],
        "[1.0E-2,3]": [float(np.float32(0.01)), 3.0],
    }
    # Synthetic examples of malformed and malicious vector exports.
    invalid = [
        "[0.5, -1.25",
        "[1] x",
        "[1,]",
        "[NaN]",
        '["1"]',
        "[null]",
        "[1e99]",
        "[[1]]",
        "[1 2]",
    ]
    invalid += ["__import__('os')", "", None]
    strings_df = create_local_df(
        spark, [(text,) for text in (*valid, *invalid)], "embedding string"
    )
    assert collect_tuples(parse_vectors(strings_df)) == [
        (vector,) for vector in valid.values()
    ] + [(None,)] * len(invalid)
    arrays_df = create_local_df(
        spark, [([0.5, 2.0],), ([math.nan],), ([1e300],)], "embedding array<double>"
    )
    assert collect_tuples(parse_vectors(arrays_df)) == [([0.5, 2.0],), (None,), (None,)]


def test_l2_normalize_handles_mixed_dimensions(spark):
    vectors = [None, [3.0, -4.0], [], [0.0], [1.0, None], [math.inf], [3e38, 3e38]]
    vectors_df = create_local_df(
        spark, [(vector,) for vector in vectors], "embedding array<float>"
    )
    rows = collect_tuples(l2_normalize(vectors_df.coalesce(1)))
    null_row = (None, None)
    assert rows[:6] == [
        null_row,
        (5.0, pytest.approx([0.6, -0.8])),
        (0.0, []),
        (0.0, [0.0]),
        null_row,
        null_row,
    ]
    assert rows[6][1] == pytest.approx([math.sqrt(0.5)] * 2)


def fake_report_service(url, timeout):
    if url.startswith("https://search.example"):
        listing = {
            name: make_search_hit(name)
            for name in ("good", "corrupt", "gone", "silent")
        } | {"twin": make_search_hit("good", "P2")}
        return 200, json.dumps({"documents": listing}).encode()
    if url == "silent":
        raise TimeoutError
    return {
        "good": (200, b"two words"),
        "corrupt": (200, b"\xff"),
        "gone": (404, b"not found"),
    }[url]


class NoDownloadSource(ReportSource):
    def document_pages(self, spark):
        pytest.fail("searched again")

    def report_files(self, spark):
        pytest.fail("downloaded again")


def test_index_build_tolerates_bad_files_and_is_skipped_when_populated(spark, lake):
    source = ReportSource(
        "https://search.example", client=FeedClient(fake_report_service, pause=0)
    )
    expected = [("good_0", "P1", None), ("twin_0", "P2", None)]
    index_df = build_report_index(lake, source, hashed_term_counts)
    assert_same_rows(
        collect_tuples(index_df, "chunk_id", "project_id", "error"), expected
    )
    assert (
        lake.metrics(tables.REPORT_FILES)["failed"],
        lake.metrics(tables.EXTRACTIONS)["unreadable"],
    ) == (2, 1)
    saved_files = sorted(collect_tuples(lake.read(tables.REPORT_METADATA), "file_name"))
    assert saved_files == [("P1_corrupt.pdf",), ("P1_good.pdf",), ("P2_twin.pdf",)]
    assert all(
        re.search("/docs/raw_pdfs/", path)
        for path in lake.read(tables.REPORT_FILES).inputFiles()
    )

    reused_index_df = build_report_index(
        lake, NoDownloadSource("anywhere"), refusing_embedder
    )
    assert_same_rows(
        collect_tuples(reused_index_df, "chunk_id", "project_id", "error"), expected
    )
    assert (
        build_report_index(
            lake, source, hashed_term_counts, size=5, overlap=0, force=True
        ).count()
        == 4
    )
    assert sorted(
        collect_tuples(index_stored_reports(lake, hashed_term_counts), "chunk_id")
    ) == [("good_0",), ("twin_0",)]


def test_reindex_extracts_each_file_once_despite_cache_eviction(
    spark, lake, monkeypatch
):
    record_downloads(
        lake,
        ReportSource(
            "https://search.example", client=FeedClient(fake_report_service, pause=0)
        ),
    )
    extraction_count = spark.sparkContext.accumulator(0)
    original_write = Lakehouse.write

    def read_pages(content):
        extraction_count.add(1)
        return [content.decode()]

    def write_and_evict_cache(*args, **kwargs):
        written_df = original_write(*args, **kwargs)
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().master().removeRdd(
                rdd_id, True
            )
        return written_df

    monkeypatch.setattr(Lakehouse, "write", write_and_evict_cache)
    monkeypatch.setattr(
        indexing, "in_parallel", lambda _, actions: [action() for action in actions]
    )
    index_stored_reports(lake, hashed_term_counts, make_python_extractor(read_pages))
    assert extraction_count.value == 3


def test_reindex_handles_duplicate_and_invalid_files_consistently_across_tables(
    spark, lake
):
    # Synthetic files, including one that is intentionally corrupt.
    files = [
        ("a", "P1", b"one two"),
        ("b", None, b" "),
        ("c", "P2", b"\xff"),
        ("d", "P2", None),
        (None, "P3", b"x"),
    ]
    schema = "doc_id string, project_id string, content binary"
    files_df = lake.write(tables.REPORT_FILES, create_local_df(spark, files, schema))
    metadata_df = files_df.selectExpr(
        "doc_id", "project_id", "_metadata.file_path AS path"
    )
    lake.write(
        tables.REPORT_METADATA, metadata_df.union(metadata_df.filter("doc_id = 'a'"))
    )
    index_df = index_stored_reports(lake, hashed_term_counts, size=4, overlap=1)
    expected_chunks = [
        ("a_0", "P1", "one "),
        ("a_1", "P1", " two"),
        ("a_2", "P1", "o"),
    ] * 2
    for df in (index_df, lake.read(tables.CHUNKS)):
        assert_same_rows(
            collect_tuples(df, "chunk_id", "project_id", "text"), expected_chunks
        )
    expected_outcomes = [("a", 7, "ok")] * 2 + [
        ("b", 1, "empty"),
        ("c", 1, "unreadable"),
        ("d", None, "not_downloaded"),
    ]
    assert_same_rows(
        collect_tuples(lake.read(tables.EXTRACTIONS), "doc_id", "n_bytes", "outcome"),
        expected_outcomes,
    )


def test_index_is_not_published_during_embedding_outage(spark, lake):
    source = ReportSource(
        "https://search.example", client=FeedClient(fake_report_service, pause=0)
    )
    with pytest.raises(ConnectionError, match="Every call"):
        build_report_index(lake, source, refusing_embedder)
    index_df = build_report_index(lake, source, hashed_term_counts)
    assert (
        collect_tuples(index_df, "embedding")
        == [(compute_term_counts("two words"),)] * 2
    )


@pytest.mark.parametrize("announced", [{"total": 1000}, {}])
def test_live_search_paginates_to_end_and_records_failed_page(lake, announced):
    def fake_service(url, timeout):
        if not (params := dict(parse_qsl(urlsplit(url).query))):
            return 200, b"text"
        offset = int(params["os"])
        doc_ids = (
            range(offset, min(offset + int(params["rows"]), 1000))
            if params["docty"] == "Final Report"
            else []
        )
        body = {
            **announced,
            "documents": {
                doc_id: make_search_hit(f"file{doc_id}") for doc_id in doc_ids
            },
        }
        return 503 if offset == 400 else 200, json.dumps(body).encode()

    source = ReportSource(
        "https://search.example",
        None,
        "Final Report",
        FeedClient(fake_service, pause=0, backoff=0),
    )
    saved_rows = collect_tuples(
        record_downloads(lake, source).filter("outcome = 'saved'"), "doc_id"
    )
    assert sorted(int(doc_id) for (doc_id,) in saved_rows) == [
        *range(400),
        *range(600, 1000),
    ]
    assert collect_tuples(
        lake.read(tables.SEARCH_PAGES).filter("outcome = 'dead'"), "page_offset"
    ) == [(400,)]
    assert lake.metrics(tables.SEARCH_PAGES)["cut_short"] == 0


def test_sync_rejects_embedding_model_mismatch(spark, lake):
    first_embedder, second_embedder = (
        HostedEmbedder("", name, transport=offline_service)
        for name in ("first", "second")
    )
    reembed_index(
        lake,
        make_input_df(spark, "chunk_vectors", [{"chunk_id": "a_0", "text": "old"}]),
        first_embedder,
    )
    with pytest.raises(ValueError, match="embedded by first"):
        sync_index(lake, make_downloads_df(spark), second_embedder)


def test_sync_replaces_whole_documents_and_skips_already_embedded_chunks(spark, lake):
    existing_rows = [
        {"chunk_id": chunk_id, "text": "old", "embedding": [1.0]}
        for chunk_id in ("a_b_0", "a_b_1", "a_0", "bad_0", "plain")
    ]
    lake.write(tables.INDEX, make_input_df(spark, "chunk_vectors", existing_rows))
    files_df = make_downloads_df(
        spark, ("a_b", 5, b"revised"), ("bad", 5, b"\xff"), ("plain", 5, b"new")
    )
    expected = [
        ("a_b_0", "revised"),
        ("a_0", "old"),
        ("bad_0", "old"),
        ("plain_0", "new"),
    ]

    synced_df = sync_index(lake, files_df, hashed_term_counts)
    assert_same_rows(collect_tuples(synced_df, "chunk_id", "text"), expected)
    assert (
        lake.metrics(tables.INDEX).items()
        >= {"added": 1, "replaced": 1, "removed": 2}.items()
    )
    resynced_df = sync_index(
        lake,
        files_df.union(make_downloads_df(spark, ("a_b", 1, b"older"))),
        refusing_embedder,
    )
    assert_same_rows(collect_tuples(resynced_df), collect_tuples(synced_df))


def test_sync_embeds_each_new_chunk_once(spark, lake, tmp_path):
    call_log = tmp_path / "sent"

    def recording_embedder(texts):
        with call_log.open("a") as log_file:
            log_file.write(" ".join(texts) + " ")
        return hashed_term_counts(texts)

    lake.write(
        tables.INDEX,
        make_input_df(spark, "chunk_vectors", [{"chunk_id": "kept_0", "text": "old"}]),
    )
    sync_index(
        lake,
        make_downloads_df(spark, ("a", 1, b"first"), ("b", 1, b"second")),
        recording_embedder,
    ).collect()
    assert sorted(call_log.read_text().split()) == ["first", "second"]
    assert lake.metrics(tables.INDEX)["failed"] == 0


def test_sync_preserves_existing_chunks_on_failure_and_retries_next_run(spark, lake):
    lake.write(
        tables.INDEX,
        make_input_df(
            spark,
            "chunk_vectors",
            [{"chunk_id": "a_0", "text": "old", "embedding": [1.0]}],
        ),
    )
    files_df = make_downloads_df(spark, ("a", 1, b"poison"), ("b", 1, b"fine"))
    synced_df = sync_index(lake, files_df, picky_embedder)
    assert dict(collect_tuples(synced_df, "text", "embedding")) == {
        "old": [1.0],
        "fine": compute_term_counts("fine"),
    }
    assert (
        lake.metrics(tables.INDEX).items()
        >= {"postponed": 1, "added": 1, "replaced": 0, "removed": 0}.items()
    )
    assert ("a_0", "ValueError: refused") in collect_tuples(
        lake.read(tables.INDEX_CHANGES), "chunk_id", "error"
    )
    resynced_df = sync_index(lake, files_df, hashed_term_counts)
    assert collect_tuples(lake.read(tables.INDEX_CHANGES), "chunk_id") == [("a_0",)]
    assert dict(collect_tuples(resynced_df, "text", "embedding")) == {
        text: compute_term_counts(text) for text in ("poison", "fine")
    }


def test_repair_reembeds_only_chunks_without_valid_vector(spark, lake):
    chunks_df = make_input_df(
        spark,
        "chunk_vectors",
        [{"chunk_id": text, "text": text} for text in ("poison", "fine")],
    )
    reembed_index(lake, chunks_df, picky_embedder)
    repaired_df = repair_index(lake, hashed_term_counts)
    assert collect_tuples(lake.read(tables.INDEX_REPAIRS), "chunk_id", "fault") == [
        ("poison", "missing")
    ]
    expected = [(text, compute_term_counts(text), None) for text in ("poison", "fine")]
    assert_same_rows(
        collect_tuples(repaired_df, "text", "embedding", "error"), expected
    )
    assert_same_rows(
        collect_tuples(
            repair_index(lake, refusing_embedder), "text", "embedding", "error"
        ),
        expected,
    )


def test_connection_error_does_not_trigger_per_row_retries(spark, tmp_path):
    call_log = tmp_path / "calls"

    def unavailable_embedder(texts):
        with call_log.open("a") as log_file:
            log_file.write("x" * len(texts))
        raise ConnectionError("down")

    rows = collect_tuples(
        embed_text(
            spark.range(300).selectExpr("string(id) AS text"), unavailable_embedder
        ),
        "error",
    )
    assert (rows, len(call_log.read_text())) == (
        [("ConnectionError: down",)] * 300,
        300,
    )
