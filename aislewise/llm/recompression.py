"""Run-length grammars built by recompression (Jeż, 2015), with longest common extension queries (I, 2017).

Block compression replaces each run of a repeated symbol with a new symbol. Pair compression partitions the symbols into
left and right sets, and replaces each adjacent left-right pair with a new symbol. The two alternate until one symbol
remains. Both depend only on adjacent symbols, so equal substrings are parsed identically except near their boundaries,
and comparing them symbol by symbol takes time logarithmic in their length. All comparisons are exact.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from aislewise.llm.arrays import mix64, concat_ranges, run_starts

FORWARD, BACKWARD = 0, 1


class Grammar:
    """A run-length grammar that derives a sequence of terminals, encoded as non-negative integers.

    Each rule expands to two ``children``, or to ``powers`` copies of one child. Rules are numbered in creation order.
    For each position and direction, ``largest`` holds the largest symbol starting there, and ``copies`` holds the
    number of consecutive copies of that symbol remaining in its block.
    """

    def __init__(self, sequence: np.ndarray):
        self.terminals = self.symbol_count = int(sequence.max(initial=0)) + 1
        capacity = self.terminals + len(sequence)
        self.children = np.zeros((2, capacity), np.int32)
        self.powers = np.ones(capacity, np.int32)
        self.lengths = np.ones(capacity, np.int32)
        self.largest = np.tile(sequence.astype(np.int32), (2, 1))
        self.copies = np.ones((2, len(sequence)), np.int32)

        symbols = self.largest[FORWARD].copy()
        positions = np.arange(len(sequence), dtype=np.int32)
        for phase in itertools.count():
            if len(symbols) <= 1:
                break
            symbols, positions = self._compress_pairs(
                *self._compress_blocks(symbols, positions), phase
            )

    def common_extensions(
        self, first: np.ndarray, second: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the longest common extension length, in terminals, from each pair of positions (inclusive).

        The sequence must begin and end with unique sentinel terminals, and the two positions in a pair must differ.
        """
        largest = self.largest[direction]
        copies = self.copies[direction]
        children = self.children[direction]
        lengths, active, positions = (
            np.zeros(len(first), np.int64),
            np.arange(len(first)),
            np.stack([first, second]),
        )
        symbols, counts = largest[positions], copies[positions]
        while len(active):
            newer_symbols = symbols.max(axis=0)
            is_match = symbols[0] == symbols[1]
            # On a mismatch, expand the newer symbol, since it cannot occur inside the older one.
            should_expand = (symbols == newer_symbols) & ~is_match
            counts = np.where(should_expand, self.powers[symbols], counts)
            symbols = np.where(should_expand, children[symbols], symbols)

            matched = np.flatnonzero(is_match)
            match_lengths = self.lengths[newer_symbols[matched]] * counts[
                :, matched
            ].min(axis=0)
            lengths[active[matched]] += match_lengths
            positions[:, matched] += (
                match_lengths if direction == FORWARD else -match_lengths
            )
            symbols[:, matched], counts[:, matched] = (
                largest[positions[:, matched]],
                copies[positions[:, matched]],
            )

            unresolved = np.flatnonzero(is_match | (newer_symbols >= self.terminals))
            active, positions, symbols, counts = (
                array.take(unresolved, axis=-1)
                for array in (active, positions, symbols, counts)
            )
        return lengths

    def _compress_blocks(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        repeats = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        if not len(repeats):
            return symbols, positions
        block_offsets = run_starts(repeats - np.arange(len(repeats)))
        block_starts = repeats[block_offsets] - 1
        extra_copies = np.diff(block_offsets, append=len(repeats))
        rank = concat_ranges(1, extra_copies)
        self.copies[FORWARD, positions[repeats]] = (
            np.repeat(extra_copies + 1, extra_copies) - rank
        )
        self.copies[BACKWARD, positions[repeats] - 1] = rank

        block_symbols = symbols[block_starts]
        new_symbols = self._name(block_symbols, extra_copies)
        self.children[:, new_symbols], self.powers[new_symbols] = (
            block_symbols,
            extra_copies + 1,
        )
        self.lengths[new_symbols] = self.lengths[block_symbols] * (extra_copies + 1)
        return self._replace(symbols, positions, block_starts, repeats, new_symbols)

    def _compress_pairs(
        self, symbols: np.ndarray, positions: np.ndarray, phase: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge left-right pairs. Sides are assigned by hash, which merges a quarter of adjacent pairs on average."""
        is_left = (
            mix64(symbols.astype(np.uint64) | np.uint64(phase << 32)).view(np.int64) < 0
        )
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        left = symbols[pair_starts]
        right = symbols[pair_starts + 1]
        new_symbols = self._name(left, right)
        self.children[FORWARD, new_symbols], self.children[BACKWARD, new_symbols] = (
            left,
            right,
        )
        self.lengths[new_symbols] = self.lengths[left] + self.lengths[right]
        return self._replace(
            symbols, positions, pair_starts, pair_starts + 1, new_symbols
        )

    def _name(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Allocate a new symbol ID for each distinct pair of integers."""
        encoded = pa.array(first.astype(np.int64) << 32 | second).dictionary_encode()
        new_symbols = encoded.indices.to_numpy() + np.int64(self.symbol_count)
        self.symbol_count += len(encoded.dictionary)
        return new_symbols

    def _replace(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        start_indices: np.ndarray,
        drop_indices: np.ndarray,
        new_symbols: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        starts = positions[start_indices]
        symbols[start_indices] = self.largest[FORWARD, starts] = self.largest[
            BACKWARD, starts + self.lengths[new_symbols] - 1
        ] = new_symbols
        keep_mask = np.ones(len(symbols), bool)
        keep_mask[drop_indices] = False
        retained_indices = np.flatnonzero(keep_mask)
        return symbols[retained_indices], positions[retained_indices]
