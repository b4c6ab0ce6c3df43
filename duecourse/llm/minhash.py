"""Word shingles and MinHash labels for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from duecourse.llm.fuse_filter import splitmix64_mix
from duecourse.llm.tasks import sizes_to_offsets, expand_ranges

#: Number of MinHash values per 64-bit label. Each takes one byte, most significant first.
LABEL_DIGITS = 8

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Words are split on ASCII whitespace. A text shorter than ``shingle_size`` words produces a
    single shingle, and a text with no words produces none.
    """
    hashes, word_counts = _word_hashes(texts)
    # Zero-pad each text so that shingles never cross into the next one.
    starts = sizes_to_offsets(word_counts + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[expand_ranges(starts[:-1], word_counts)] = hashes
    shingles = np.zeros(starts[-1], np.uint64)
    for shift in range(shingle_size):
        shingles = (
            shingles * np.uint64(_ODD_MULTIPLIER)
            + padded[shift : shift + len(shingles)]
        )
    shingles = splitmix64_mix(shingles)
    ends = starts[:-1] + np.minimum(
        word_counts, np.maximum(word_counts - shingle_size + 1, 1)
    )
    return [
        _distinct_values(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def tree_labels(sets: list[np.ndarray], num_trees: int) -> np.ndarray:
    """Compute one MinHash label per shingle set and LSH tree.

    The probability that two sets match on a label digit approximates their Jaccard similarity.
    """
    values = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
    seeds = np.arange(1, num_trees * LABEL_DIGITS + 1, dtype=np.uint64)
    multipliers = splitmix64_mix(seeds).astype(np.uint32) | 1
    min_hashes = np.stack(
        [np.minimum.reduceat(values * m, starts) for m in multipliers], axis=1
    )
    digits = splitmix64_mix(min_hashes.astype(np.uint64)).astype(np.uint8)
    return digits.view(">i8").astype(np.int64)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes and the word count of each text."""
    fields = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(fields.flatten(), "")
    words = fields.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    row_indices = pc.list_parent_indices(fields).filter(is_word).to_numpy()
    return hashes[words.indices.to_numpy()], np.bincount(
        row_indices, minlength=len(texts)
    )


def _distinct_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
