"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import hash_texts, mix64

KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``size`` keys one-to-one onto the slots ``0 .. size - 1``. Unknown strings map to an arbitrary slot.

    A bucket's displacement is either a seed that hashes its keys to free slots or, for a single-key bucket, the
    bitwise complement of that key's slot.
    """

    size: int
    displacements: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> PerfectHash:
        hashes, size = hash_texts(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("A perfect hash needs keys, and no two with the same hash")
        displacements = np.zeros(size // KEYS_PER_BUCKET + 1, np.int32)
        buckets = (hashes % len(displacements)).view(np.int64)
        bucket_sizes = np.bincount(buckets)[buckets]
        occupied = np.zeros(size, bool)
        # Place the largest buckets first. Buckets of equal size try each seed together, and those that collide retry.
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            seed = 0
            while len(pending):
                slots = _hash_to_slots(hashes[pending], np.uint64(seed), size)
                collides = occupied[slots] | (np.bincount(slots)[slots] > 1)
                placed = ~np.isin(buckets[pending], buckets[pending[collides]])
                displacements[buckets[pending[placed]]], occupied[slots[placed]] = (
                    seed,
                    True,
                )
                pending, seed = pending[~placed], seed + 1
        displacements[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(size, displacements)

    def slots(self, strings: pa.Array) -> np.ndarray:
        hashes = hash_texts(strings)
        displacements = self.displacements[hashes % len(self.displacements)]
        return np.where(
            displacements < 0,
            ~displacements,
            _hash_to_slots(hashes, displacements.astype(np.uint64), self.size),
        )


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes + seeds) % size).view(np.int64)
