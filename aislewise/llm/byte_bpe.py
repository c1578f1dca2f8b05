"""Byte-level byte-pair encoding and decoding (Sennrich et al., 2016; Radford et al., 2019) as column functions.

A regex splits each text into pre-tokens. Most are already in the vocabulary and are resolved by a single minimal
perfect hash lookup. The rest are merged from their bytes using a linked list and a heap of candidate merges, which
takes ``O(n log n)`` time even for very long pre-tokens. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    iter_text_chunks,
    iter_slices_releasing_memory,
)
from aislewise.llm.perfect_hash import PerfectHash
from aislewise.llm.token_cache import TokenCache, assemble_token_ids

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers added after Unicode 16. The regex package recognises them but tiktoken does not, so they are
# treated as unassigned when splitting; otherwise token ids would differ from those used at serving time.
POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
POST_UNICODE_16_PATTERN = (
    "["
    + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", POST_UNICODE_16_CODE_POINTS).split())
    + "]"
)
UNASSIGNED = "\uffff"
# Limit how much text is pre-tokenized at once, since each pre-token is materialised as a Python string.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class BytePairCodec:
    """BPE tokenizer. ``tokens`` maps ids to bytes and ``slot_ids`` maps hash slots to ids. Lower ids merge first."""

    tokens: pa.BinaryArray
    whole_tokens: PerfectHash
    slot_ids: np.ndarray
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        if any(bytes([value]) not in ranks for value in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary has a token for every byte, and no rank twice"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        keys = pa.array(ranks.keys(), pa.binary())
        vocab_hash = PerfectHash.of(keys)
        slot_ids = np.empty(len(ranks), np.int32)
        slot_ids[vocab_hash.slots(keys)] = list(ranks.values())
        return cls(tokens, vocab_hash, slot_ids, pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a vocabulary file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without truncation or special tokens. Null or empty text gives an empty array.

        Reads no other columns. Duplicate rows get identical ids, and an empty DataFrame stays empty.
        """

        @F.arrow_udf("array<int>")
        def byte_pair_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self._encoded(batches)

        return byte_pair_encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an out-of-vocabulary id raises an error."""

        @F.arrow_udf("binary")
        def byte_pair_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
                yield from (
                    self._decode(id_lists[rows].flatten(), lengths[rows])
                    for rows in iter_slices_releasing_memory(4 * lengths)
                )

        return byte_pair_decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Return an ``(ids, decoded)`` struct using one Python worker; chaining ``encode`` and ``decode`` uses two."""

        @F.arrow_udf("ids array<int>, decoded binary")
        def byte_pair_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in self._encoded(batches):
                decoded = self._decode(
                    id_lists.flatten(), id_lists.value_lengths().to_numpy()
                )
                yield pa.StructArray.from_arrays(
                    [id_lists, decoded], ["ids", "decoded"]
                )

        return byte_pair_round_trip(text)

    def _encoded(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        ranks = {token: rank for rank, token in enumerate(self.tokens.to_pylist())}
        merge_cache = TokenCache(partial(_encode_cache_misses, ranks), pa.binary())
        return (
            self._encode(chunk, merge_cache)
            for texts in batches
            for chunk in iter_text_chunks(texts, CHUNK_BYTES)
        )

    def _encode(self, texts: pa.Array, merge_cache: TokenCache) -> pa.ListArray:
        pre_tokens = pre_tokenize(texts.fill_null(""), self.pattern)
        dict_array = (
            pa.array(list(chain.from_iterable(pre_tokens)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        candidate_ids = self.slot_ids[self.whole_tokens.slots(dict_array.dictionary)]
        in_vocab = pc.equal(
            self.tokens.take(candidate_ids), dict_array.dictionary
        ).to_numpy(zero_copy_only=False)
        hits = to_list_array(candidate_ids[in_vocab], np.arange(in_vocab.sum() + 1))
        id_lists = pa.concat_arrays(
            [hits, merge_cache.ids_of(dict_array.dictionary.filter(~in_vocab))]
        )
        positions = (
            np.where(in_vocab, np.cumsum(in_vocab), len(hits) + np.cumsum(~in_vocab))
            - 1
        )
        return assemble_token_ids(
            id_lists,
            positions[dict_array.indices.to_numpy()],
            lengths_to_offsets([len(row) for row in pre_tokens]),
        )

    def _decode(self, ids: pa.Array, lengths: np.ndarray) -> pa.BinaryArray:
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            raise ValueError(
                f"The vocabulary has no id {ids.filter(tokens.is_null())[0]}"
            )
        token_bytes, token_offsets = from_binary_array(tokens)
        return to_binary_array(token_bytes, token_offsets[lengths_to_offsets(lengths)])


def pre_tokenize(texts: pa.Array, pattern: str) -> list[list[str]]:
    """Split each text into pre-tokens matching ``pattern``, using Unicode 16 character classes."""
    splitter = regex.compile(pattern)
    masked = pc.replace_substring_regex(texts, POST_UNICODE_16_PATTERN, UNASSIGNED)
    pre_tokens = list(map(splitter.findall, masked.to_pylist()))
    for row in np.flatnonzero(pc.not_equal(masked, texts)):
        text = texts[row].as_py()
        pre_tokens[row] = [
            text[match.start() : match.end()]
            for match in splitter.finditer(masked[row].as_py())
        ]
    return pre_tokens


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges until none remain and return the token ids. The lowest rank merges first, leftmost on ties.

    Each segment is identified by its start offset. ``ends[start]`` is its end, or 0 once merged into its predecessor.
    """
    size, get_rank = len(pre_token), ranks.get
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    pairs = (
        (get_rank(pre_token[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if (
            start
            and (rank := get_rank(pre_token[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(pre_token[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[pre_token[start:end]] for start, end in enumerate(ends[:size]) if end]


def _encode_cache_misses(
    ranks: Mapping[bytes, int], misses: list[bytes]
) -> pa.ListArray:
    return pa.array(
        [merge_bytes(pre_token, ranks) for pre_token in misses], pa.list_(pa.int32())
    )
