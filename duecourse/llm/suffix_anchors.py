"""Minimizer sampling of the suffixes to sort, guaranteed to cover every repeated window.

A window's anchor is its minimizer: the position of the k-gram with the smallest hash (Schleimer
et al., 2003; Roberts et al., 2004). It depends only on the window's bytes, so identical windows
have their anchors at the same offset. Adjacent windows usually share an anchor: with 200-byte
windows, about one position in 75 is selected.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from duecourse.llm.fuse_filter import splitmix64_mix

_WINDOWS_PER_STEP = 1 << 15
_BYTE_CODES = splitmix64_mix(np.arange(1, 257, dtype=np.uint64))
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's row, position, first and last window starts, and hash."""

    row: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray
    fingerprint: np.ndarray

    def where(self, selection: np.ndarray) -> Anchors:
        """Return the anchors selected by a boolean mask or by indices."""
        return Anchors(*(column[selection] for column in self))


def anchor_length(window: int) -> int:
    """Return the k-gram length used to select anchors for the given window size."""
    return max(1, window // 4)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Find the anchor of every window within a single text, as byte offsets into ``data``."""
    kgram_length = anchor_length(window)
    parts = [(np.empty(0, np.int64),) * 3]
    previous = -1
    for start in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        codes = _BYTE_CODES.take(data[start : start + _WINDOWS_PER_STEP + window - 1])
        hashes = _sliding_reduce(codes, kgram_length, _combine_hashes)
        ranks = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_ranks = _sliding_reduce(
            ranks,
            window - kgram_length + 1,
            lambda left, right, _: np.minimum(left, right),
        )
        minimizers = (min_ranks & _LOW_32_BITS_MASK).view(np.int64) + start
        changes = np.flatnonzero(np.diff(minimizers, prepend=previous))
        positions = minimizers[changes]
        previous = minimizers[-1]
        parts.append(
            (positions, changes + start, hashes[positions - start].view(np.int64))
        )
    position, first, fingerprint = map(np.concatenate, zip(*parts))
    row = np.searchsorted(offsets, position, "right") - 1
    last = np.minimum(np.append(first, len(data))[1:] - 1, offsets[row + 1] - window)
    first = np.maximum(first, offsets[row])
    return Anchors(row, position, first, last, fingerprint).where(first <= last)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` by doubling. The last step's halves may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return left * (_BYTE_CODES[span.bit_length()] | np.uint64(1)) + right
