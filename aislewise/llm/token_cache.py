"""Helpers shared by both tokenization operators: vocabulary path resolution and token ID caching."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.arrays import to_list_array

# Per-task limit on the total size of cached pieces. Frequent pieces appear early, so there is no eviction.
MAX_CACHED_BYTES = 16 << 20


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Resolve a file in ``directory``, defaulting to ``$TOKENIZER_DIR``. Only the driver needs read access."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(directory) / filename


class TokenCache:
    """A per-task cache of token IDs keyed by text piece. ``encode`` is called with the list of cache misses."""

    def __init__(self, encode: Callable[[list], pa.ListArray], piece_type: pa.DataType):
        self._encode = encode
        self._pieces = pa.array([], piece_type)
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        indices = pc.index_in(distinct_pieces, self._pieces).fill_null(-1).to_numpy()
        is_new = indices < 0
        new_pieces = distinct_pieces.filter(is_new)
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode(new_pieces.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        indices = np.where(is_new, len(self._pieces) + np.cumsum(is_new) - 1, indices)
        if self._pieces.nbytes + new_pieces.nbytes <= MAX_CACHED_BYTES:
            self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(indices)


def assemble_token_ids(
    piece_ids: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate token IDs per text, where text ``i`` consists of the pieces ``codes[offsets[i]:offsets[i + 1]]``."""
    ordered_ids = piece_ids.take(codes)
    return to_list_array(ordered_ids.values, ordered_ids.offsets.to_numpy()[offsets])
