"""Tests that packing places each token once, minimizes padding and balances attention cost."""

from __future__ import annotations

import heapq
import random
import zlib
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from duecourse.llm.packing import (
    AttentionCost,
    assemble_sequences,
    pack_documents,
    plan_pool,
)
from duecourse.llm.queries import WORD_TOKENIZER, packed_pieces
from duecourse.llm.tokenizing import tokenizer_path
from tests.llm.corpora import (
    get_texts_by_id,
    make_documents,
    generate_text,
    with_edge_case_rows,
)

TOKENIZER_FILE = tokenizer_path(WORD_TOKENIZER)
ATTENTION_COST = AttentionCost()


def count_contiguous_tokens(pieces, id_field: str, offset_field: str) -> Counter:
    """Count tokens per document or sequence, asserting that its pieces are contiguous from 0."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: getattr(piece, offset_field)):
        assert (
            getattr(piece, offset_field) == token_counts[getattr(piece, id_field)]
            and piece.length > 0
        )
        token_counts[getattr(piece, id_field)] += piece.length
    return token_counts


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(), st.integers(1, 70)))
def test_plan_pool_minimizes_sequence_count(lengths):
    pieces = list(plan_pool(lengths, 16, ATTENTION_COST))
    sequence_lengths = count_contiguous_tokens(pieces, "sequence_id", "offset")
    assert count_contiguous_tokens(pieces, "doc_id", "start") == Counter(lengths)
    assert max(sequence_lengths.values(), default=0) <= 16 and len(
        sequence_lengths
    ) == -(-sum(lengths.values()) // 16)


def test_plan_pool_bounds_heap_pops_when_many_documents_are_split(monkeypatch):
    pop_counter = count()
    original_heappop = heapq.heappop
    monkeypatch.setattr(
        heapq, "heappop", lambda heap: (next(pop_counter), original_heappop(heap))[1]
    )
    pieces = list(
        plan_pool(
            {doc_id: 1100 + doc_id % 200 for doc_id in range(2000)},
            2048,
            ATTENTION_COST,
        )
    )
    assert 2000 < len(pieces) and next(pop_counter) <= 2 * len(pieces)


def test_assigns_longest_document_first_to_cheapest_sequence_with_capacity():
    pieces = plan_pool({1: 2, 2: 6, 3: 4, 4: 4, 5: 3}, 10, AttentionCost(linear=0))
    # Two 4-token pieces cost less (32) than one 6-token piece. Their sequence fits 2 more tokens, not 3.
    assert {piece.doc_id: piece.sequence_id for piece in pieces} == {
        2: 0,
        3: 1,
        4: 1,
        5: 0,
        1: 1,
    }


def test_balances_attention_cost_better_than_first_fit():
    rng = random.Random(1)
    lengths = {doc_id: rng.choice([16, 32, 64, 128, 1024]) for doc_id in range(2000)}
    balanced_costs = Counter()
    first_fit_costs = Counter()
    sequence_lengths = Counter()
    for piece in plan_pool(lengths, 2048, ATTENTION_COST):
        balanced_costs[piece.sequence_id] += ATTENTION_COST(piece.length)
    for length in sorted(lengths.values(), reverse=True):
        sequence_id = next(i for i in count() if sequence_lengths[i] + length <= 2048)
        sequence_lengths[sequence_id] += length
        first_fit_costs[sequence_id] += ATTENTION_COST(length)
    assert len(balanced_costs) == len(first_fit_costs)
    assert np.std(list(balanced_costs.values())) < np.std(
        list(first_fit_costs.values())
    )
    # As few sequences as possible hold two long documents, given the document and sequence counts.
    min_long_pairs = list(lengths.values()).count(1024) - len(balanced_costs)
    assert (
        list(balanced_costs.values()).count(2 * ATTENTION_COST(1024)) == min_long_pairs
    )


@pytest.mark.usefixtures("as_if_large")
def test_sequences_preserve_all_document_tokens(spark):
    rows = with_edge_case_rows(
        [
            generate_text(seed, num_words)
            for seed, num_words in enumerate([9000, 5, 5, 5, 40])
        ]
    )
    packed_df = pack_documents(
        make_documents(spark, rows), TOKENIZER_FILE, 1, capacity=48, pool_documents=6
    ).cache()
    pieces = packed_df.collect()
    sequences = assemble_sequences(packed_df, 7, capacity=48).collect()
    sequence_lengths = count_contiguous_tokens(pieces, "sequence_id", "offset")
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    for sequence_id, length in sequence_lengths.items():
        assert tokens_by_sequence[sequence_id][length:] == (
            [] if length.bit_count() == 1 else [7] * (48 - length)
        )

    tokens_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += tokens_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in get_texts_by_id(rows).items()
    }


def test_null_text_produces_only_eos_token(spark):
    (piece,) = packed_pieces(make_documents(spark, [(5, None)])).drop("ids").collect()
    assert piece == (5, 0, 1, zlib.crc32(b"\1\0\0\0"), 1, 0, 0)


def test_empty_input(spark):
    assert assemble_sequences(packed_pieces(make_documents(spark, [])), 0).isEmpty()
