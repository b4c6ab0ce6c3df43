"""Task-level candidate generation and verification for LSH forest tiles.

Each subtree is split into blocks of bounded size, and a tile pairs one block with itself or with
another. Document pairs are generated only inside the task, in bounded batches; the output has at
most one row per tile member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from duecourse.llm.minhash import LABEL_DIGITS
from duecourse.llm.tasks import (
    Columns,
    split_ranges_by_size,
    group_bounds,
    sizes_to_offsets,
    expand_ranges,
)

#: Key columns of a subtree and of a tile. A tile member is a document in the tile's ``low`` or
#: ``high`` block. Documents in the same ``clique`` are already known to be linked.
SUBTREE_KEYS = ["tree", "prefix"]
TILE_KEYS = [*SUBTREE_KEYS, "low", "high"]
TILE_MEMBER_COLUMNS = [*TILE_KEYS, "block", "doc_id", "clique"]

_PAIRS_PER_BATCH = 500_000
_WORDS_PER_BATCH = 2_000_000
_DIGIT_VALUES = 256 ** np.arange(LABEL_DIGITS, dtype=np.uint64)


def find_sets_near_centroid(
    sets: list[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroid (shingles in a majority of the sets) and a mask of the sets near it.

    A set is near if it is within half the distance that the threshold allows. Jaccard distance
    obeys the triangle inequality, so any two sets near the same centroid are linked.
    """
    values, _, inverse, counts = np.unique_all(np.concatenate(sets))
    in_centroid = 2 * counts > len(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    intersection = np.add.reduceat(
        in_centroid[inverse], sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    union = sizes + in_centroid.sum() - intersection
    cutoff = (1 + threshold) / 2
    return (
        np.sort(values[in_centroid]),
        intersection * cutoff.denominator >= union * cutoff.numerator,
    )


def candidate_depths(members: pa.Table, min_depth: int, threshold: Fraction) -> Columns:
    """Return the tile members that have candidates, each with a bitmask of the match depths."""
    masks = np.zeros(len(members), np.int32)
    for left, right, depths in _iter_candidate_pairs(members, min_depth, threshold):
        for depth in range(min_depth, LABEL_DIGITS + 1):
            for side in (left, right):
                masks[side[depths == depth]] |= 1 << depth
    return (
        *members.select(TILE_MEMBER_COLUMNS).filter(masks > 0).to_pydict().values(),
        masks[masks > 0],
    )


def verify_candidates(
    members: pa.Table,
    sets: list[np.ndarray],
    min_depth: int,
    threshold: Fraction,
    wanted: range,
) -> Columns:
    """Check the exact Jaccard similarity of candidate pairs whose deepest match is in ``wanted``.

    For each linked tile member, returns its document id, the id of its component's root within the
    tile, its number of linked documents (including duplicates), and its minimum link similarity.
    """
    doc_ids, copies, sizes = (
        members[name].to_numpy() for name in ("doc_id", "copies", "size")
    )
    shingles = np.concatenate(sets)
    offsets = sizes_to_offsets(sizes)
    tile_bounds = group_bounds(members, TILE_KEYS)
    roots, degrees, min_similarity = (
        np.arange(len(members)),
        np.zeros_like(sizes),
        np.ones(len(members)),
    )
    for left, right, depths in _iter_candidate_pairs(members, min_depth, threshold):
        in_range = (depths >= wanted.start) & (depths < wanted.stop)
        left, right = left[in_range], right[in_range]
        intersection = np.zeros(len(left), np.int64)
        bounds = np.unique(np.searchsorted(left, tile_bounds))
        for tile in map(slice, bounds, bounds[1:]):
            intersection[tile] = _intersection_sizes(
                shingles, offsets, left[tile], right[tile]
            )
        union = sizes[left] + sizes[right] - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        left = left[is_similar]
        right = right[is_similar]
        similarity = (intersection / union)[is_similar]
        for src, dst in ((left, right), (right, left)):
            np.add.at(degrees, src, copies[dst])
            np.minimum.at(min_similarity, src, similarity)
        roots = _merge_components(roots, left, right)
    return [
        column[degrees > 0]
        for column in (doc_ids, doc_ids[roots], degrees, min_similarity)
    ]


def _iter_candidate_pairs(
    members: pa.Table, min_depth: int, threshold: Fraction
) -> Iterator[Columns]:
    """Yield batches of row index pairs with the length of their longest common prefix in any tree.

    ``members`` must hold complete, sorted tiles. A pair is assigned to the first tree in which it
    shares a prefix of ``min_depth`` digits, so it is emitted once across the forest. Pairs whose
    set sizes differ too much to reach the threshold are pruned, as are chance collisions with too
    few matching digits. By Hoeffding's bound, the latter check drops a linked pair about once in
    60 million times.
    """
    labels = members["labels"].combine_chunks().flatten().to_numpy().view(np.uint64)
    labels = np.ascontiguousarray(labels.reshape(len(members), -1).T)
    prefixes = labels >> 8 * (LABEL_DIGITS - min_depth)
    trees, sizes, cliques = (
        members[name].to_numpy() for name in ("tree", "size", "clique")
    )
    total_digits = len(labels) * LABEL_DIGITS
    min_matches = float(threshold) * total_digits - 3 * math.sqrt(total_digits)
    rows = np.arange(len(members))
    same_block = members["low"].to_numpy() == members["high"].to_numpy()
    right_starts = np.where(
        same_block, rows + 1, _group_ends(members, [*TILE_KEYS, "block"])
    )
    pair_counts = _group_ends(members, TILE_KEYS) - right_starts
    for start, end in split_ranges_by_size(
        sizes_to_offsets(pair_counts), _PAIRS_PER_BATCH
    ):
        left = np.repeat(rows[start:end], pair_counts[start:end])
        right = expand_ranges(right_starts[start:end], pair_counts[start:end])
        for earlier_tree, prefix in enumerate(prefixes[: trees[start:end].max()]):
            is_new = (prefix[left] != prefix[right]) | (trees[left] <= earlier_tree)
            left, right = left[is_new], right[is_new]
        min_size = np.minimum(sizes[left], sizes[right])
        max_size = np.maximum(sizes[left], sizes[right])
        is_candidate = (
            min_size * threshold.denominator >= max_size * threshold.numerator
        )
        is_candidate &= cliques[left] != cliques[right]
        left, right = left[is_candidate], right[is_candidate]
        min_xor, match_counts = np.full(len(left), ~np.uint64(0)), np.zeros(
            len(left), np.int32
        )
        for label in labels:
            label_xor = label[left] ^ label[right]
            np.minimum(min_xor, label_xor, out=min_xor)
            match_counts += np.bitwise_count(
                (label_xor.view(np.uint8) == 0).view(np.uint64)
            )
        depths = LABEL_DIGITS - np.searchsorted(_DIGIT_VALUES, min_xor, "right")
        yield [column[match_counts >= min_matches] for column in (left, right, depths)]


def _group_ends(members: pa.Table, keys: list[str]) -> np.ndarray:
    bounds = group_bounds(members, keys)
    return np.repeat(bounds[1:], np.diff(bounds))


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size from bitsets of shingles that occur more than once."""
    first_row = left[0]
    rows = first_row + np.flatnonzero(
        np.bincount(np.concatenate([left, right]) - first_row)
    )
    sizes = offsets[rows + 1] - offsets[rows]
    values = shingles[expand_ranges(offsets[rows], sizes)]
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(rows)), sizes)[order]
    is_repeat = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    bits = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    left = np.searchsorted(rows, left)
    right = np.searchsorted(rows, right)
    intersection = np.zeros(len(left), np.int64)
    num_words = bits[-1] // 64 + 1 if len(bits) else 0
    step = max(1, min(num_words, _WORDS_PER_BATCH // len(left)))
    for word in range(0, num_words, step):
        chunk = slice(*np.searchsorted(bits, [64 * word, 64 * (word + step)]))
        bitsets = np.zeros(len(rows) * step, np.int64)
        np.add.at(
            bitsets,
            set_indices[chunk] * step + bits[chunk] // 64 - word,
            1 << bits[chunk] % 64,
        )
        bitsets = bitsets.view(np.uint64).reshape(len(rows), step)
        intersection += np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
    return intersection


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given pairs and return the smallest row index in each row's component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
