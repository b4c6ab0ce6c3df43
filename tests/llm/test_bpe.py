"""Test that rank-array BPE encoding and decoding match the ``tokenizers`` library."""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duecourse.llm import bpe, queries
from duecourse.llm.tokenizing import ChunkEncoder, library_encoder, tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents, generate_text, table, with_edge_case_rows

TOKENIZER_FILE = tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_FILE)
EDGE_CASE_FRAGMENTS = [*" \n\t\r\xa0\x85\x1f 　'sa1é×÷.,Σ日", "'ll", "<|endoftext|>"]


@cache
def encoders(name: str, encoder) -> tuple:
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    return ChunkEncoder(encoder(tokenizer_json)), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize(
    "name, encoder",
    [
        (queries.BYTE_TOKENIZER, bpe.rank_array_encoder),
        (queries.WORD_TOKENIZER, library_encoder),
    ],
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map("".join)
)
def test_chunked_encoding_matches_full_text_encoding(name, encoder, text):
    chunk_encoder, reference = encoders(name, encoder)
    assert chunk_encoder(pa.array([text])).ids.tolist() == reference.encode(text).ids


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("duecourse.llm.tokenizing.CACHE_BYTES", 1000)
    chunk_encoder, reference = encoders(queries.BYTE_TOKENIZER, library_encoder)
    for text in [generate_text(seed, 200, 300) for seed in range(5)]:
        assert (
            chunk_encoder(pa.array([text])).ids.tolist() == reference.encode(text).ids
        )


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert bpe.merge_by_scan("abc", {("a", "b"): 1, ("b", "c"): 0}) == ["a", "bc"]
    assert bpe.merge_by_scan("aaaaa", {("a", "a"): 0, ("aa", "a"): 1}) == ["aa", "aaa"]


@settings(deadline=None, database=None)
@given(
    st.text("ab", min_size=1),
    st.permutations(["a a", "a b", "b a", "aa b", "ab a", "b ba"]),
)
def test_heap_merge_matches_scan_merge(word, merges):
    ranks = {tuple(pair.split()): rank for rank, pair in enumerate(merges)}
    assert bpe.merge_by_heap(word, ranks) == bpe.merge_by_scan(word, ranks)


def test_encode_decode_round_trips_every_row(spark):
    rows = with_edge_case_rows([generate_text(1, 100_000)])
    decoded = bpe.decode_documents(
        bpe.encode_documents(make_documents(spark, rows), TOKENIZER_FILE),
        TOKENIZER_FILE,
    )
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or "").ids, text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(decoded.collect(), expected)
    assert_same_rows(
        bpe.encode_and_decode(make_documents(spark, rows), TOKENIZER_FILE).collect(),
        expected,
    )


def test_decode_handles_nulls_invalid_ids_and_partial_characters(spark):
    partial_char_ids = REFERENCE_TOKENIZER.encode("📦").ids[:1]
    rows = [(1, None), (2, [None, -1, 10**6, 64]), (3, partial_char_ids)]
    decoded = bpe.decode_documents(
        table(spark, "doc_id long, ids array<int>", rows), TOKENIZER_FILE
    )
    assert dict(decoded.drop("ids").collect()) == {1: "", 2: "a", 3: "�"}


def test_handles_empty_input(spark):
    assert bpe.decode_documents(
        bpe.encode_documents(make_documents(spark, []), TOKENIZER_FILE), TOKENIZER_FILE
    ).isEmpty()


def test_round_trip_query_matches_reference_digests(spark, small_sample):
    expected = []
    for row in pq.read_table(f"{small_sample}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_sample).collect(), expected)
