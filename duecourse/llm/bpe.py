"""Byte-level BPE encoding and decoding, with a contiguous rank array per word.

A word is represented by its subword boundaries and the merge rank of each adjacent pair. Each merge
scans for the lowest rank, deletes that boundary, and recomputes the two neighboring ranks. For
typical word lengths this is faster than a pointer-based structure. Encoding and decoding are both
row-wise and require no shuffle.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from duecourse.llm.corpus import select_id_and_text
from duecourse.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    split_ranges_by_size,
    flatten_bytes,
    map_batches,
)
from duecourse.llm.tokenizing import Encode, BroadcastTokenizer, pack_ids

Ranks = dict[tuple[str, str], int]

#: Scanning is quadratic, so longer words use a heap, which applies merges in the same order.
SHORT_WORD_BYTES = 256
_DECODED_SCHEMA = "doc_id long, ids array<int>, text string"
_NO_MERGE = 1 << 30
_IDS_PER_BATCH = 1 << 20
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 and up, in order.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for the full ``text``, matching ``tokenizers`` output.

    Special token strings in the text are encoded as special tokens. Null and empty text yields no
    ids. Each input row produces one output row, including duplicates and rows with a null id.
    """
    tokenizer = BroadcastTokenizer.load(documents.sparkSession, tokenizer_file)

    def encode(batches: Batches) -> Iterator[Columns]:
        for batch, tokens in tokenizer.encode(batches, rank_array_encoder):
            yield batch["doc_id"], tokens.as_lists()

    return map_batches(
        select_id_and_text(documents), encode, "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null lists, null ids and out-of-vocabulary ids decode to an empty string. Invalid UTF-8 bytes
    are replaced with U+FFFD.
    """
    tokenizer = BroadcastTokenizer.load(encoded.sparkSession, tokenizer_file)

    def decode(batches: Batches) -> Iterator[Columns]:
        decode_table = _build_decode_table(tokenizer.definition.value)
        for batch in batches:
            for start, end in split_ranges_by_size(
                batch["ids"].offsets.to_numpy(), _IDS_PER_BATCH
            ):
                rows = batch.slice(start, end - start)
                yield rows["doc_id"], rows["ids"], _decode_ids(
                    rows["ids"], decode_table
                )

    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    id_lists = encoded.select(col("doc_id").cast("long"), ids)
    return map_batches(id_lists, decode, _DECODED_SCHEMA)


def encode_and_decode(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Fuse :func:`encode_documents` and :func:`decode_documents` to use a single Python worker."""
    tokenizer = BroadcastTokenizer.load(documents.sparkSession, tokenizer_file)

    def round_trip(batches: Batches) -> Iterator[Columns]:
        decode_table = _build_decode_table(tokenizer.definition.value)
        for batch, tokens in tokenizer.encode(batches, rank_array_encoder):
            id_lists = tokens.as_lists()
            yield batch["doc_id"], id_lists, _decode_ids(id_lists, decode_table)

    return map_batches(select_id_and_text(documents), round_trip, _DECODED_SCHEMA)


def rank_array_encoder(definition: str) -> Encode:
    """Build an encoder from the byte-level vocabulary and merges in ``tokenizers`` JSON."""
    config = json.loads(definition)
    pre_config = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_config.get("type") != "ByteLevel"
        or config["model"]["type"] != "BPE"
    ):
        raise ValueError("Expected a byte-level BPE tokenizer without a normalizer")
    pre_tokenizer = ByteLevel(
        add_prefix_space=False, use_regex=pre_config.get("use_regex", True)
    )
    vocabulary = config["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    ranks = {(left, right): rank for rank, (left, right) in enumerate(pairs)}
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_regex = re.compile(f"({special_pattern or '(?!)'})")

    def encode_text(text: str) -> Iterator[int]:
        for segment in special_regex.split(text):
            if segment in special_tokens:
                yield special_tokens[segment]
                continue
            for word, _ in pre_tokenizer.pre_tokenize_str(segment):
                merge = (
                    merge_by_scan if len(word) <= SHORT_WORD_BYTES else merge_by_heap
                )
                yield from map(vocabulary.__getitem__, merge(word, ranks))

    return lambda texts: [pack_ids(encode_text(text)) for text in texts]


def merge_by_scan(word: str, ranks: Ranks) -> list[str]:
    """Return the subwords after applying BPE merges in rank order, breaking ties leftmost first."""
    bounds = list(range(len(word) + 1))
    pair_ranks = [ranks.get(pair, _NO_MERGE) for pair in zip(word, word[1:])]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        merge_index = pair_ranks.index(min_rank)
        del bounds[merge_index + 1], pair_ranks[merge_index]
        for neighbor in (merge_index - 1, merge_index):
            if 0 <= neighbor < len(pair_ranks):
                start, middle, end = bounds[neighbor : neighbor + 3]
                pair_ranks[neighbor] = ranks.get(
                    (word[start:middle], word[middle:end]), _NO_MERGE
                )
    return [word[start:end] for start, end in zip(bounds, bounds[1:])]


def merge_by_heap(word: str, ranks: Ranks) -> list[str]:
    """Return the same subwords as :func:`merge_by_scan` in O(n log n) time."""
    size = len(word)
    next_start: list[int | None] = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := next_start[start]) < size:
            end = next_start[middle]
            if (rank := ranks.get((word[start:middle], word[middle:end]))) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] == middle and next_start[middle] == end:
            next_start[start], next_start[middle], prev_start[end] = end, None, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return [word[start:end] for start, end in enumerate(next_start) if end is not None]


@lru_cache(maxsize=1)
def _build_decode_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
    config = json.loads(definition)
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(remapped_bytes)
    }
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)],
        pa.large_binary(),
    )


def _decode_ids(id_lists: pa.ListArray, decode_table: pa.Array) -> list[str]:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    data, byte_offsets = flatten_bytes(
        decode_table.take(np.minimum(ids.view(np.uint32), unknown_id))
    )
    list_offsets = id_lists.offsets.to_numpy()
    texts = binary_array(data, byte_offsets[list_offsets - list_offsets[0]])
    return [text.decode("utf-8", "replace") for text in texts.to_pylist()]
