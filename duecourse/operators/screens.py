"""Bounded-size Bloom filters for prefiltering rows by key without a shuffle.

A filter has no false negatives but allows false positives, so downstream steps must do their own
exact matching. The false positive rate grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    xxhash64,
)

from duecourse.sources.workspace import materialize

#: Maximum number of 64-bit words that a filter broadcasts, regardless of the number of keys.
MAX_WORDS = 1 << 20
# All-zero words are not stored, so small key sets get a nearly exact filter at no extra cost.
_MIN_WORDS = 1 << 16
# The false positive rate is about 1% at the first load factor; most rows pass at the second.
_KEYS_PER_WORD, _USELESS_KEYS_PER_WORD = 5, 32
_MASK = " | ".join(f"shiftleft(1L, int((_mixed >> {6 * i}) & 63))" for i in range(4))


def fingerprint(keys: Sequence[Column | str]) -> Column:
    """Return a 40-bit hash of the key. Equal values of the same types have equal hashes."""
    return shiftrightunsigned(xxhash64(*keys), 24).alias("fingerprint")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over a set of keys. Rows with equal keys always pass or fail together."""

    words: DataFrame | None = None
    """The bit array as 64-bit words, or None for a filter that passes every row."""
    size: int = 0

    @classmethod
    def of(cls, fingerprints_df: DataFrame) -> KeyFilter:
        """Build a filter from a ``fingerprint`` column. The input is read twice."""
        key_count = fingerprints_df.count()
        if key_count > MAX_WORDS * _USELESS_KEYS_PER_WORD:
            return cls()
        num_words = min(max(key_count // _KEYS_PER_WORD, _MIN_WORDS), MAX_WORDS)
        words_df = (
            fingerprints_df.withColumn("_mixed", xxhash64("fingerprint"))
            .groupBy(_word(num_words).alias("_word"))
            .agg(bit_or(expr(_MASK)).alias("_bits"))
        )
        return cls(materialize(words_df), num_words)

    def passed(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return the rows whose key matches the filter, including false positives."""
        return rows if self.words is None else self._probe(rows, keys, "left_semi")

    def rejected(self, rows: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return exactly the rows that :meth:`passed` excludes."""
        return (
            rows.limit(0)
            if self.words is None
            else self._probe(rows, keys, "left_anti")
        )

    def _probe(
        self, rows: DataFrame, keys: Sequence[Column | str], how: str
    ) -> DataFrame:
        all_bits_set = (col("_word") == _word(self.size)) & expr(
            f"(~_bits & ({_MASK})) = 0"
        )
        hashed_df = rows.withColumn("_mixed", xxhash64(fingerprint(keys)))
        return hashed_df.join(broadcast(self.words), all_bits_set, how).drop("_mixed")


def _word(num_words: int) -> Column:
    return shiftrightunsigned("_mixed", 24) % num_words
