"""Cost-balanced packing of documents into training sequences.

With per-document attention masking, a sequence holding one long document costs more than one
holding many short ones, and the most expensive sequence determines the training step time. Pieces
are therefore assigned longest first, each to the lowest-cost sequence with enough free space.

Documents are hash-partitioned by id into pools of bounded size. Each pool is planned independently
from document lengths alone, and the token ids are joined back only after planning.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from duecourse.llm.corpus import select_id_and_text, deduplicate_by_id, stored_step
from duecourse.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    flatten_bytes,
    chunked,
    map_batches,
    map_groups,
    split_batches_by_bytes,
)
from duecourse.llm.tokenizing import SLICE_BYTES, BroadcastTokenizer

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long"
_SEQUENCE_BITS = 32
_PIECES_PER_BATCH = 50_000


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece of n tokens: ``linear * n + quadratic * n * n``.

    A transformer layer with hidden size d takes about 24 d^2 n + 4 d n^2 operations, so the ratio
    of the linear to the quadratic coefficient is 6 d to 1. The defaults assume d = 1,024.
    """

    linear: int = 6 * 1024
    quadratic: int = 1

    def __call__(self, length: int) -> int:
        return (self.linear + self.quadratic * length) * length


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids and its position in a sequence."""

    doc_id: int
    start: int
    length: int
    doc_tokens: int
    sequence_id: int
    offset: int


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    cost: AttentionCost = AttentionCost(),
    pool_documents: int = 20_000,
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output has the columns of :class:`Piece` plus the token ``ids`` as little-endian uint32.

    ``end_id`` is appended to each document, so a null or empty text produces only that token. Every
    token belongs to exactly one piece, and long documents span multiple sequences. Total unused
    space per pool is less than ``capacity`` tokens. Ties in document length are broken by document
    id. Sequence ids are unique, but consecutive only within a pool. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    spark = documents.sparkSession
    tokenizer = BroadcastTokenizer.load(spark, tokenizer_file)
    token_dtype = np.dtype(
        "<u2" if max(tokenizer.vocabulary_size - 1, end_id) < 1 << 16 else "<u4"
    )

    def tokenize(batches: Batches) -> Iterator[Columns]:
        for batch, tokens in tokenizer.encode(batches):
            tokens = tokens.ended_with(end_id)
            ids = binary_array(tokens.ids.astype(token_dtype), tokens.offsets)
            yield batch["doc_id"], np.diff(tokens.offsets), ids

    def plan_pieces(pool: pa.Table) -> Iterator[Columns]:
        lengths = dict(zip(pool["doc_id"].to_pylist(), pool["doc_tokens"].to_pylist()))
        first_id = pool["pool"][0].as_py() << _SEQUENCE_BITS
        for pieces in chunked(
            plan_pool(lengths, capacity, cost, first_id), _PIECES_PER_BATCH
        ):
            yield np.array(pieces, np.int64).T

    def cast_to_uint32(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, SLICE_BYTES, "ids"):
            data, offsets = flatten_bytes(batch["ids"])
            uint32_ids = data.view(token_dtype).astype("<u4")
            yield *batch.columns[:-1], binary_array(
                uint32_ids, offsets // token_dtype.itemsize
            )

    texts = deduplicate_by_id(select_id_and_text(documents))
    schema = "doc_id long, doc_tokens long, ids binary"
    tokens = stored_step(spark, map_batches, texts, tokenize, schema)
    pool_id = pmod(xxhash64("doc_id"), lit(1 + tokens.count() // pool_documents))
    lengths = tokens.select("doc_id", "doc_tokens", pool_id.alias("pool"))
    pieces = map_groups(lengths, "pool", plan_pieces, PIECE_SCHEMA)
    # Group by document before the join to avoid copying a long document's ids for every piece.
    plans = pieces.groupBy("doc_id").agg(
        collect_list(struct(*Piece._fields)).alias("pieces")
    )
    joined = tokens.join(plans, "doc_id").select(inline("pieces"), "ids")
    itemsize = token_dtype.itemsize
    ids = substring("ids", col("start") * itemsize + 1, col("length") * itemsize).alias(
        "ids"
    )
    return map_batches(
        joined.select(*Piece._fields, ids),
        cast_to_uint32,
        f"{PIECE_SCHEMA}, ids binary",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``.

    Each row has the sequence's token ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces. A
    sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def plan_pool(
    lengths: dict[int, int], capacity: int, cost: AttentionCost, first_id: int = 0
) -> Iterator[Piece]:
    """Pack documents of the given lengths into the minimum number of sequences.

    Each document first fills as many whole sequences as it can. Its remainder is split only if it
    fits in no sequence. In that case it fills the sequence with the most free space, and the
    overflow is requeued by length.
    """
    remainders = []
    for doc_id, doc_tokens in sorted(lengths.items()):
        for start in range(0, doc_tokens - capacity + 1, capacity):
            yield Piece(doc_id, start, capacity, doc_tokens, first_id, 0)
            first_id += 1
        remainders.append((-(doc_tokens % capacity), doc_id, doc_tokens))
    num_sequences = -(sum(neg_length for neg_length, _, _ in remainders) // capacity)
    sequences = _OpenSequenceQueue(range(first_id, first_id + num_sequences), capacity)
    heapq.heapify(remainders)
    while remainders and (remainder := -remainders[0][0]):
        _, doc_id, doc_tokens = remainders[0]
        total_cost, sequence_id, free_space = sequences.take(remainder)
        length = min(remainder, free_space)
        yield Piece(
            doc_id,
            doc_tokens - remainder,
            length,
            doc_tokens,
            sequence_id,
            capacity - free_space,
        )
        sequences.put_back(total_cost + cost(length), sequence_id, free_space - length)
        heapq.heapreplace(remainders, (length - remainder, doc_id, doc_tokens))


class _OpenSequenceQueue:
    """Priority queue of open sequences, ordered by cost.

    Sequences too full for the current length stay in a second heap until a shorter piece fits.
    Requested lengths must be non-increasing, so that a sequence leaves the cost heap only when it
    is assigned a piece.
    """

    def __init__(self, sequence_ids: range, capacity: int):
        self._by_cost = [(0, sequence_id, capacity) for sequence_id in sequence_ids]
        self._by_room: list[tuple[int, tuple[int, int, int]]] = []

    def take(self, length: int) -> tuple[int, int, int]:
        """Pop the lowest-cost sequence that fits ``length``, as ``(cost, id, free_space)``.

        Falls back to the sequence with the most free space if none fits.
        """
        while self._by_room and -self._by_room[0][0] >= length:
            heapq.heappush(self._by_cost, heapq.heappop(self._by_room)[1])
        return (
            heapq.heappop(self._by_cost)
            if self._by_cost
            else heapq.heappop(self._by_room)[1]
        )

    def put_back(self, total_cost: int, sequence_id: int, free_space: int) -> None:
        if free_space:
            heapq.heappush(
                self._by_room, (-free_space, (total_cost, sequence_id, free_space))
            )
