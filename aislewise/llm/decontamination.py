"""Detect exact and approximate benchmark matches in documents using q-gram filtering (Rasmussen et al., 2006).

By the q-gram lemma, a passage of ``m`` characters that aligns to a text with ``k`` edits shares at least
``m + 1 - q * (k + 1)`` q-grams with it, all on ``k + 1`` adjacent diagonals. Shared q-grams are therefore counted in
overlapping diagonal bands, using a sliding window over each item, and only windows that reach this lower bound are
aligned. The filter has no false negatives. Items too short for approximate matching are matched exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    code_points,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    run_starts,
    split_batches,
    text_sizes,
)
from aislewise.llm.documents import (
    corpus_bytes,
    document_id,
    document_text,
    with_row_key,
    row_key,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.storage import snapshot

# Benchmarks up to this size are broadcast whole. Larger ones are sharded, with one corpus scan per shard.
SHARE_BYTES = 64 << 20
# An index is about 100x the size of its items, so each task indexes one block of this size at a time.
BLOCK_BYTES = 1 << 20
# Number of document chunks a task buffers per pass when there are multiple blocks to search.
MAX_BUFFERED_CHUNKS = 16
HITS_AT_ONCE = 250_000
WINDOWS_AT_ONCE = 4096
# Consecutive windows per group. One probe per group is aligned first, since its edit distance bounds the others.
NEIGHBOURS = 16
SLOTS_PER_GRAM = 8
# Normalised text contains no newlines, so newline padding stops alignments from crossing document boundaries.
SEPARATOR = "\n"
# Matches two adjacent word characters, excluding scripts that do not separate words with spaces.
INSIDE_WORD = regex.compile(
    r"(?V1)[\w--[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]]{2}"
)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item to a document. Case and whitespace are always normalised.

    A window of ``excerpt_chars`` or ``passage_chars``, at any offset in the item, must align with at most
    ``error_rate`` edits per character. For short windows, edits are capped at what the q-gram lemma supports. The
    shortest excerpt guaranteed to be detected is therefore ``excerpt_chars`` long, about 13 words. The longer window
    catches passages whose edits are spread too evenly for the shorter one. Items shorter than a window are aligned in
    full. Items below ``min_chars`` would match anywhere if edits were allowed, so they must match exactly and on word
    boundaries.
    """

    q: int = 8
    error_rate: float = 0.1
    passage_chars: int = 128
    min_chars: int = 20
    excerpt_chars: int = 78

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars
            and 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "Expected 1 <= q <= min_chars <= passage_chars, and an error rate below 1 / q"
            )
        if self.excerpt_chars < self.min_chars:
            raise ValueError("Expected min_chars <= excerpt_chars")

    def passages(self, item: str) -> list[str]:
        """Split an item into distinct passages that overlap enough for every window to fit entirely within one."""
        text = normalised(item)
        window = max(self.excerpt_chars, self.passage_chars)
        last_start = max(len(text) - 4 * window, 0)
        starts = (
            [*range(0, last_start, 3 * window), last_start]
            if len(text) >= self.min_chars
            else []
        )
        return list(dict.fromkeys(text[start : start + 4 * window] for start in starts))

    def edit_budget(self, length: int) -> int:
        return min(math.floor(round(self.error_rate * length, 9)), length // self.q - 1)


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Check each document against a benchmark of ``(item_id, text)`` items.

    Returns ``(doc_id, contaminated, n_items, item_ids, edits)`` for every input row. ``item_ids`` lists the matched
    items in ascending order. ``edits`` is the minimum edit distance over their windows, or null for a clean document.

    Null and empty texts on either side never match. Duplicate items count once, and items without an id count as a
    single item with a null id. Duplicate documents each produce a row, and long texts and items are not truncated. An
    empty benchmark marks all documents clean, empty input returns no rows, and extra columns are ignored regardless
    of name.
    """
    matches_df = (
        _find_benchmark_matches(docs, benchmark, matching)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set(F.struct("item_id")))["item_id"].alias(
                "item_ids"
            ),
            F.min("edits").alias("edits"),
        )
    )
    item_ids = F.coalesce("item_ids", F.array())
    return lookup_join(
        docs.select(document_id(), row_key()), matches_df, "row_key", "left"
    ).select(
        "doc_id",
        F.isnotnull("edits").alias("contaminated"),
        F.size(item_ids).cast("bigint").alias("n_items"),
        item_ids.alias("item_ids"),
        "edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` flags, preserving all input columns."""
    contaminated_keys = (
        _find_benchmark_matches(docs, benchmark, matching).select("row_key").distinct()
    )
    return lookup_join(
        with_row_key(docs), contaminated_keys, "row_key", "left_anti"
    ).select("row.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return ``(row_key, item_id, edits)`` for the benchmark items matched in each document."""
    texts = docs.select(row_key(), document_text())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), document_text()
    ).distinct()
    n_shards = max(1, math.ceil(corpus_bytes(items) / SHARE_BYTES))
    shard_results = []
    for shard_id in range(n_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        ).toArrow()
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(shard)
        matches_df = texts.mapInArrow(
            partial(_scan_partition, broadcast_shard, matching),
            "row_key bigint, item_id bigint, edits bigint",
        )
        shard_results.append(snapshot(matches_df))
        broadcast_shard.destroy()
    return reduce(DataFrame.union, shard_results)


def _scan_partition(
    share: Broadcast, matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = [
        share.value[rows]
        for rows in slice_by_size(text_sizes(share.value["text"]), BLOCK_BYTES)
    ]
    get_searcher = lru_cache(maxsize=1)(
        lambda block_id: _ItemSearcher(blocks[block_id], matching)
    )
    chunks = (
        (batch["row_key"], list(map(normalised, batch["text"].to_pylist())))
        for batch in split_batches(batches)
    )
    while buffered_chunks := list(
        islice(chunks, MAX_BUFFERED_CHUNKS if len(blocks) > 1 else 1)
    ):
        for block_id in range(len(blocks)):
            for keys, texts in buffered_chunks:
                yield from get_searcher(block_id).leaks(keys, texts).to_batches()


class _ItemSearcher:
    """Matcher for a block of items, using a q-gram index plus an Aho-Corasick automaton for short items."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self.item_ids = items["item_id"]
        self.short_items = ahocorasick.Automaton()
        passages = []
        item_rows = []
        for row, item in enumerate(map(normalised, items["text"].to_pylist())):
            item_passages = matching.passages(item)
            passages += item_passages
            item_rows += [row] * len(item_passages)
            if item and not item_passages:
                self.short_items.add_word(
                    item, [*self.short_items.get(item, []), (row, len(item))]
                )
        self.short_items.make_automaton()
        self.owners = np.array(item_rows)
        self.index = PassageIndex(passages, matching) if passages else None

    def leaks(self, keys: pa.Array, texts: list[str]) -> pa.Table:
        """Return ``(row_key, item_id, edits)`` for the items matched in each text. Texts must be normalised."""
        padding = SEPARATOR * (
            2 * self.index.half_band + NEIGHBOURS if self.index else 1
        )
        joined_text = padding.join([*texts, ""])
        matches = [
            np.array(list(self._verbatim(joined_text)), np.int64).reshape(-1, 3).T
        ]
        if self.index:
            passage_ids, ends, edits = self.index.matches(code_points(joined_text))
            matches.append([self.owners[passage_ids], ends, edits])
        item_rows, ends, edits = np.hstack(matches)
        doc_rows = (
            np.searchsorted(
                lengths_to_offsets([len(text) + len(padding) for text in texts]),
                ends - 1,
                "right",
            )
            - 1
        )
        match_table = pa.table(
            {
                "row_key": keys.take(doc_rows),
                "item_id": self.item_ids.take(item_rows),
                "edits": edits,
            }
        )
        best_matches = match_table.group_by(
            ["row_key", "item_id"], use_threads=False
        ).aggregate([("edits", "min")])
        return best_matches.rename_columns({"edits_min": "edits"})

    def _verbatim(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the item row, end offset and edit distance for each exact, whole-word match of a short item."""
        for last_pos, entries in (
            self.short_items.iter(text) if len(self.short_items) else ()
        ):
            for row, length in entries:
                if not any(
                    pos >= 0 and INSIDE_WORD.match(text, pos)
                    for pos in (last_pos - length, last_pos)
                ):
                    yield row, last_pos + 1, 0


class PassageIndex:
    """Hash index of passage q-grams. Collisions only inflate hit counts, so they cause no false negatives."""

    def __init__(self, passages: Sequence[str], matching: MatchConfig):
        self.q = matching.q
        self.window_chars = sorted({matching.excerpt_chars, matching.passage_chars})
        self.lengths = np.array([len(passage) for passage in passages])
        self.offsets = lengths_to_offsets(self.lengths)
        self.characters = code_points("".join(passages))
        window_lengths = np.minimum.outer(self.lengths, self.window_chars)
        self.longest = int(window_lengths.max())
        # Edit budgets and minimum hit counts, both indexed by window length.
        self.budgets = np.array(
            [matching.edit_budget(length) for length in range(self.longest + 1)]
        )
        self.bounds = np.arange(self.longest + 1) + 1 - self.q * (self.budgets + 1)
        self.half_band, self.fewest = max(
            int(self.budgets[window_lengths].max()), 1
        ), int(self.bounds[window_lengths].min())

        gram_positions = concat_ranges(self.offsets[:-1], self.lengths - self.q + 1)
        self.slot_bits = max((SLOTS_PER_GRAM * len(gram_positions)).bit_length(), 16)
        slots = self._slots(self.characters)[gram_positions]
        self.place = gram_positions[np.argsort(slots)]
        self.slot_sizes = np.bincount(slots, minlength=1 << self.slot_bits).astype(
            np.int32
        )
        self.slot_starts = np.cumsum(self.slot_sizes, dtype=np.int32) - self.slot_sizes
        self.slot_used = self.slot_sizes > 0

    def matches(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage ids, text end offsets and edit distances of windows within their edit budget.

        The result always includes the best window of each occurrence.
        """
        results = [np.empty((3, 0), np.int64)]
        for hits in self._hits(text):
            for window_size in self.window_chars:
                results.append(
                    self._verified(
                        text, self._promising_windows(hits, window_size), window_size
                    )
                )
        return tuple(np.hstack(results))

    def _slots(self, text: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(text) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += text[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> 32 - self.slot_bits

    def _hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted keys ``band * len(characters) + position`` for shared q-grams. Each falls in two bands."""
        slots = self._slots(text)
        n_chars = len(self.characters)
        text_positions = np.flatnonzero(self.slot_used[slots])
        starts = self.slot_starts[slots[text_positions]]
        sizes = self.slot_sizes[slots[text_positions]]
        overlap = self.longest + self.half_band
        for chunk in slice_by_size(sizes, HITS_AT_ONCE):
            # Overlap chunks by one alignment length so that all hits of an alignment share at least one chunk.
            chunk = slice(
                chunk.start,
                np.searchsorted(
                    text_positions, text_positions[chunk.stop - 1] + overlap
                ),
            )
            gram_positions = self.place[concat_ranges(starts[chunk], sizes[chunk])]
            keys = (
                np.repeat(text_positions[chunk], sizes[chunk]) - gram_positions
            ) // self.half_band * n_chars + gram_positions
            yield np.sort(np.concatenate([keys, keys - n_chars]))

    def _located(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each key into a passage id and an offset within that passage."""
        positions = keys % len(self.characters)
        passage_ids = np.searchsorted(self.offsets, positions, "right") - 1
        return passage_ids, positions - self.offsets[passage_ids]

    def _promising_windows(self, hits: np.ndarray, window_size: int) -> np.ndarray:
        """Return the sorted start keys of all candidate windows that reach the q-gram lower bound within a band."""
        # A window contains n hits if it covers both hit i and hit i + n - 1.
        spans = hits[self.fewest - 1 :] - hits[: max(len(hits) - self.fewest + 1, 0)]
        first_indices = np.flatnonzero(spans <= window_size - self.q)
        passage_ids, offsets = self._located(hits[first_indices])
        passage_starts = hits[first_indices] - offsets
        lengths = np.minimum(self.lengths[passage_ids], window_size)
        last_indices = first_indices + self.bounds[lengths] - 1
        min_starts = np.maximum(
            hits.take(last_indices, mode="clip") + self.q - lengths, passage_starts
        )
        max_starts = np.minimum(
            hits[first_indices], passage_starts + self.lengths[passage_ids] - lengths
        )
        meets_bound = (last_indices < len(hits)) & (min_starts <= max_starts)
        min_starts = min_starts[meets_bound]
        max_starts = max_starts[meets_bound]
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return concat_ranges(min_starts, max_starts - min_starts + 1)

    def _verified(
        self, text: np.ndarray, windows: np.ndarray, window_size: int
    ) -> np.ndarray:
        """Return stacked passage ids, end offsets and edit distances for candidates within their edit budget.

        Neighbours of a probe that matches exactly are skipped.
        """
        passage_ids, offsets = self._located(windows)
        lengths = np.minimum(self.lengths[passage_ids], window_size)
        budgets = self.budgets[lengths]
        group_starts = run_starts(windows - offsets % NEIGHBOURS)
        group_sizes = np.diff(group_starts, append=len(windows))
        probes = group_starts + group_sizes // 2
        ends, edits = np.zeros_like(windows), budgets + 1
        ends[probes], edits[probes] = self._align(
            text, windows[probes], lengths[probes]
        )
        # Shifting a window by one character saves at most one edit, and an exact match cannot be improved.
        window_probes = np.repeat(probes, group_sizes)
        shifts = np.abs(windows - windows[window_probes])
        needs_alignment = (
            (shifts > 0)
            & (edits[window_probes] > 0)
            & (edits[window_probes] - shifts <= budgets)
        )
        ends[needs_alignment], edits[needs_alignment] = self._align(
            text, windows[needs_alignment], lengths[needs_alignment]
        )
        return np.stack([passage_ids, ends, edits])[:, edits <= budgets]

    def _align(
        self, text: np.ndarray, windows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each window's banded edit distance in vectorised batches. Return stacked end offsets and costs."""
        band_width = 2 * self.half_band
        results = [np.empty((2, 0), np.int64)]
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        for batch_start in range(0, len(windows), WINDOWS_AT_ONCE):
            bands, starts = np.divmod(
                windows[batch_start : batch_start + WINDOWS_AT_ONCE],
                len(self.characters),
            )
            text_starts = bands * self.half_band + starts
            n_rows = lengths[batch_start : batch_start + WINDOWS_AT_ONCE]
            positions = np.arange(n_rows.max() + band_width)[:, None] + text_starts
            region = np.where(
                (positions >= 0) & (positions < len(text)),
                text.take(positions, mode="clip"),
                ord(SEPARATOR),
            )
            costs = np.zeros((band_width, len(starts)), np.int32)
            for row in range(n_rows.max()):
                next_costs = costs + (
                    region[row : row + band_width]
                    != self.characters.take(starts + row, mode="clip")
                )
                np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
                costs = np.where(
                    row < n_rows,
                    np.minimum.accumulate(next_costs - diagonals) + diagonals,
                    costs,
                )
            results.append(
                np.stack(
                    [text_starts + costs.argmin(axis=0) + n_rows, costs.min(axis=0)]
                )
            )
        return np.hstack(results)
