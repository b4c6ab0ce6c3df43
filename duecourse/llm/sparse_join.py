"""Bloom filter joins between a corpus and a lookup table that matches only some of its rows.

Lookup tables such as duplicate flags grow with the corpus, so they are never broadcast. Instead, a
bounded-size Bloom filter of their join keys is broadcast, and the rows it rejects skip the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from duecourse.sources.workspace import materialize

#: Maximum number of 64-bit words in a Bloom filter. Each word is one row of the broadcast table.
MAX_FILTER_WORDS = 1 << 21
# The false positive rate is about 2% at 6 keys per word and about 50% at 32.
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 6, 32
_BITS_PER_KEY = 3


def join_sparse(
    rows: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Run an ``inner``, ``left`` or ``left_anti`` join, prefiltering ``rows`` with a Bloom filter.

    The join keys must have the same types on both sides. ``left`` and ``left_anti`` joins scan
    ``rows`` twice. If ``lookup`` would saturate the filter, all rows are shuffled instead. The
    result is the same either way.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(f"The two sides differ in the types of {', '.join(keys)}")
    lookup = materialize(lookup)
    num_keys = lookup.count()
    hinted_lookup = lookup.hint("merge")
    if num_keys > MAX_FILTER_WORDS * _MOST_KEYS_PER_WORD:
        return rows.join(hinted_lookup, list(keys), how)

    candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys, num_keys)
    joined = candidates.join(hinted_lookup, list(keys), how)
    if how == "inner":
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``lookup`` and definite non-matches.

    ``rows`` is not shuffled. The join keys must have the same types on both sides. Rows with equal
    keys end up in the same output.
    """
    lookup = materialize(lookup)
    return _split_by_bloom_filter(rows, lookup, keys, lookup.count())


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], num_keys: int
) -> tuple[DataFrame, DataFrame]:
    word_index, mask = _place(
        xxhash64(*keys), min(1 + num_keys // _KEYS_PER_WORD, MAX_FILTER_WORDS)
    )
    bloom = broadcast(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == bloom["_word"]) & (
        bloom["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


def _place(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a key hash."""
    positions = [
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words, reduce(
        _bitwise_or, bits
    )


def _bitwise_or(one: Column, other: Column) -> Column:
    return one.bitwiseOR(other)
