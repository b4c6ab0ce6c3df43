"""A static binary fuse filter with three probes and 8-bit fingerprints.

Based on Graf and Lemire, "Binary Fuse Filters: Fast and Smaller Than Xor Filters" (2022). It uses
about 9 bits per key, with no false negatives and a false positive rate of 1 in 256.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """A key matches if its slots in three adjacent segments XOR to its fingerprint."""

    seed: int
    segment_length: int
    slots: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
        keys = np.unique(keys)
        # The paper's sizing for three probes.
        size = max(len(keys), 2)
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(size * size_factor / segment_length), 3)
        for seed in count():
            empty_filter = cls(
                seed, segment_length, bytes((num_segments + seed // 8) * segment_length)
            )
            fingerprints, probes = empty_filter._probes(keys)
            layers = _peel(probes, len(empty_filter.slots))
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        slots = np.zeros(len(empty_filter.slots), np.uint8)
        for peeled, slot_indices in reversed(layers):
            slots[slot_indices] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                slots[probes[:, peeled]]
            )
        return replace(empty_filter, slots=slots.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each 64-bit key for membership. False means the key is definitely absent."""
        fingerprints, probes = self._probes(keys)
        return (
            np.bitwise_xor.reduce(np.frombuffer(self.slots, np.uint8)[probes])
            == fingerprints
        )

    def _probes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.segment_length
        hashes = splitmix64_mix(keys.view(np.uint64) + np.uint64(self.seed))
        first = (hashes >> 32) * np.uint64(len(self.slots) - 2 * length) >> 32
        second = (first + length) ^ (hashes >> 18 & length - 1)
        third = (first + 2 * length) ^ (hashes & length - 1)
        return splitmix64_mix(hashes).astype(np.uint8), np.stack(
            [first, second, third]
        ).astype(np.int64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _peel(probes: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Iteratively peel keys in singleton slots and return each layer's key and slot indices."""
    key_counts = np.bincount(probes.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, np.int64)
    np.add.at(key_index_sums, probes.ravel(), np.tile(np.arange(probes.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = probes[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
