"""Tests that WARC archives are valid, round-trip exactly and have a globally sorted index."""

from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from duecourse.errors import StorageError
from duecourse.llm.capture_index import build_index, get_capture_history, url_key
from duecourse.llm.loser_tree import merge_runs
from duecourse.llm.queries import warc_capture_index
from duecourse.llm.warc import read_archives, read_payloads, write_archives
from tests.comparison import assert_same_rows
from tests.llm.corpora import get_texts_by_id, generate_text, table, with_edge_case_rows

PAGES_SCHEMA = "page_id long, html string, url string, fetched timestamp"


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_pages_round_trip_with_deduplicated_payloads(spark, folder, min_revisit_bytes):
    # Synthetic pages, including one that mimics a record boundary and a URL with an injected header.
    forged_url = "http://a.example/ x\r\nWARC-Type: forged"
    rows = with_edge_case_rows(
        ["<p>same", "<p>same", "\r\n\r\nWARC/1.1\r\n", generate_text(1, 200_000)]
    )
    urls = [None, "", forged_url] * len(rows)
    pages_df = table(spark, PAGES_SCHEMA, [(*row, url) for row, url in zip(rows, urls)])
    write_archives(
        pages_df, folder, min_revisit_bytes=min_revisit_bytes, file_bytes=1000
    )

    html_by_id, expected = get_texts_by_id(rows), []
    for page_id, html in html_by_id.items():
        payload = html.encode()
        canonical_id = max(
            other_id for other_id in html_by_id if html_by_id[other_id] == html
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append((page_id, *type_and_reference, digest, len(payload)))
    captures_df = read_archives(folder)
    assert_same_rows(captures_df.select(captures_df.columns[2:7]).collect(), expected)
    responses = {row[0]: html_by_id[row[0]] for row in expected if row[1] == "response"}
    assert dict(read_payloads(captures_df, folder).collect()) == responses


def test_writes_exact_record_bytes_and_detects_corruption(spark, folder):
    fetched_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    pages_df = table(spark, PAGES_SCHEMA, [(3, "é", "http://a.example/", fetched_at)])
    write_archives(pages_df, folder, time_column="fetched")
    (file,) = Path(folder.uri).glob("*.warc.gz")
    record = gzip.decompress(file.read_bytes())
    assert record == (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:3>\r\n"
        b"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Target-URI: http://a.example/\r\n"
        b"WARC-Payload-Digest: sha1:%b\r\n"
        b"Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\n"
        b"\xc3\xa9\r\n\r\n"
    ) % base64.b32encode(hashlib.sha1("é".encode()).digest())

    with pytest.raises(StorageError, match="not empty"):
        write_archives(pages_df, folder)
    # Deliberately corrupt the archive.
    altered = gzip.compress(record.replace(b"\xc3\xa9", b"ee"))
    truncated = file.read_bytes()[:-9]
    for corrupted, expected_error in [
        (altered, "match its digest"),
        (truncated, "ends inside"),
    ]:
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match=expected_error):
            read_archives(folder).collect()


@pytest.mark.usefixtures("as_if_large")
def test_index_is_sorted_and_splits_hot_url_across_shards(spark, folder):
    def make_page(page_id: int) -> tuple:
        url = (
            f"https://www.h{page_id % 7}.example/{page_id % 11}"
            if page_id % 3
            else "http://hot.org"
        )
        return (
            page_id,
            "",
            url,
            datetime(2024, 1, 1, tzinfo=UTC) - timedelta(days=page_id % 50),
        )

    write_archives(
        table(spark, PAGES_SCHEMA, map(make_page, range(600))),
        folder,
        time_column="fetched",
    )
    index_df = build_index(read_archives(folder), shard_rows=60).cache()
    entries = index_df.orderBy("shard", "position").collect()
    keys = [(entry.url_key, entry.captured_at, entry.page_id) for entry in entries]
    assert keys == sorted(set(keys)) and len(keys) == 600
    assert max(entry.position for entry in entries) < 120

    history = get_capture_history(index_df, "https://WWW.hot.org/").collect()
    assert history == [entry for entry in entries if entry.page_id % 3 == 0]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(list(map(iter, runs)))) == sorted(sum(runs, []))


@pytest.mark.parametrize(
    "url, key",
    [
        ("https://www.Example.org:443/a?y=2&x=1#top", "org,example)/a?x=1&y=2"),
        ("http://b.example.org:8080", "org,example,b:8080)/"),
        ("http://[Broken", "http://[broken"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_empty_input(spark, tmp_path):
    table(spark, PAGES_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert warc_capture_index(spark, str(tmp_path)).isEmpty()
