"""Vectorised word tokenization and sliding-window helpers for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import (
    to_list_array,
    hash_texts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Split texts on ASCII whitespace. A null text has no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        is_non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_non_empty)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash for each word that is deterministic across tasks."""
        return hash_texts(self.vocabulary)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def joined(self, indices: np.ndarray | slice, offsets: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` with single spaces, using ``offsets`` as text boundaries."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(self.codes[indices]), offsets), " "
        )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Each step merges two windows into one up to twice as wide."""
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> list[int]:
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]
