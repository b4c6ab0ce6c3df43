"""Tests that suffix deduplication removes the same bytes as a brute-force sliding window scan."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecourse.llm import loser_tree
from duecourse.llm.queries import repeated_passages
from duecourse.llm.suffix_dedup import (
    SUFFIXES_PER_BUCKET,
    remove_spans,
    find_repeated_spans,
)
from duecourse.llm.suffix_runs import decode_run, encode_run
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    with_edge_case_rows,
)


def brute_force_dedup(texts: dict[int, str], window_size: int) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed span count, remaining bytes) rows."""
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}

    def get_windows(content: bytes) -> list[bytes]:
        return [
            content[offset : offset + window_size]
            for offset in range(len(content) - window_size + 1)
        ]

    window_counts = Counter(
        window for content in contents.values() for window in get_windows(content)
    )
    rows = []
    for doc_id, content in contents.items():
        removal_mask = bytearray(len(content))
        for offset, window in enumerate(get_windows(content)):
            if window_counts[window] > 1:
                removal_mask[offset : offset + window_size] = b"\1" * window_size
        remaining = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(content),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                remaining,
            )
        )
    return rows


def assert_matches_brute_force(
    spark, rows, window_size: int, suffixes_per_bucket: int = SUFFIXES_PER_BUCKET
) -> dict:
    corpus_df = make_documents(spark, rows)
    deduplicated_rows = remove_spans(
        corpus_df, find_repeated_spans(corpus_df, window_size, suffixes_per_bucket)
    ).collect()
    assert_same_rows(
        [row[:5] for row in deduplicated_rows],
        brute_force_dedup(get_texts_by_id(rows), window_size),
    )
    return {row.doc_id: row.text for row in deduplicated_rows}


def merge_sorted_runs(runs: list[list[bytes]]) -> list[tuple]:
    encoded_runs = [encode_run([(string, b"", 0, 0) for string in run]) for run in runs]
    return [
        entry[:2]
        for entry in loser_tree.merge_strings(list(map(decode_run, encoded_runs)))
    ]


def test_removes_all_200_byte_repeats_and_keeps_shorter_ones(spark):
    at_threshold, short, self_repeated, split_text = (
        generate_text(seed, 99)[:200] for seed in range(4)
    )
    texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{short[1:]}>",
        f"({short[1:]})",
        f"{self_repeated}|{self_repeated}",
    ]
    texts += [
        split_text,
        split_text[:100],
        split_text[100:],
        f"é{at_threshold[::-1]}é",
        f"©{at_threshold[::-1]}è",
    ]
    remaining_texts = assert_matches_brute_force(
        spark,
        with_edge_case_rows([*texts, generate_text(9, 30_000) + at_threshold]),
        200,
    )
    assert list(map(remaining_texts.get, range(10))) == [
        "<>",
        "()",
        *texts[2:4],
        "|",
        *texts[5:8],
        "",
        "",
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "window, bucket_suffixes", [(12, SUFFIXES_PER_BUCKET), (16, 40), (1, 1000)]
)
def test_dense_overlapping_repeats(spark, window, bucket_suffixes):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(
        spark, with_edge_case_rows(texts + texts[:1] * 30), window, bucket_suffixes
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.text("ab", max_size=6).map(str.encode), min_size=1)))
def test_merge_returns_sorted_strings_with_common_prefix_lengths(runs):
    sorted_strings = sorted(sum(runs, []))
    prefix_lengths = [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merge_sorted_runs(runs) == list(zip(prefix_lengths, sorted_strings))


def test_merge_skips_comparing_known_prefixes(monkeypatch):
    start_offsets = []
    original_common_prefix = loser_tree.common_prefix

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        start_offsets.append(known_length)
        return original_common_prefix(left, right, known_length)

    monkeypatch.setattr(loser_tree, "common_prefix", common_prefix_spy)
    merge_sorted_runs(
        [[b"x" * 100 + bytes([4 * n + run]) for n in range(50)] for run in range(4)]
    )
    assert sum(offset < 100 for offset in start_offsets) == 3 < len(start_offsets)


def test_empty_input(spark):
    assert assert_matches_brute_force(spark, [], 200) == {}


def test_job_returns_digest_of_deduplicated_content(spark, small_sample):
    documents = pq.read_table(f"{small_sample}/documents.parquet").to_pydict()
    expected = brute_force_dedup(dict(zip(documents["doc_id"], documents["text"])), 200)
    assert_same_rows(
        repeated_passages(spark, small_sample).collect(),
        [(*stats, sha256(remaining).hexdigest()) for *stats, remaining in expected],
    )
