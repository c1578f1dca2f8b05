"""Substring deduplication: remove every passage that occurs more than once in the corpus.

The corpus is split into shards. Each shard builds an Aho-Corasick automaton (Aho and Corasick, 1975) from only the
phrases that can occur in it, so the total work scales linearly with the corpus:

1. Shards compare their minimizers (Roberts et al., 2004), roughly one per fifteen windows. Equal windows have equal
   minimizers, so a window without a shared minimizer cannot occur in another shard.
2. Shards compare the hashes of the remaining windows. The shards that share a hash form a ring.
3. Each shard sends the text of those windows to its successor in the ring. A shard therefore sends and receives a
   passage only once, regardless of its frequency.
4. Each shard builds an automaton from the phrases repeated in its documents and the received passages, then scans
   both. A phrase is removed only if it matches exactly at least twice, so a hash collision alone removes nothing.
"""

from __future__ import annotations

from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    run_starts,
)
from aislewise.llm.shards import (
    Columns,
    ShardedCorpus,
    pack_by_bucket,
    expand_to_input_rows,
)
from aislewise.llm.words import TokenizedTexts, window_hashes, sliding_window_min

SHARD_BYTES = 2 << 20
MINIMIZER_WORDS = 7
# An automaton uses about 300 bytes of memory per phrase word.
AUTOMATON_WORDS = 400_000
# pyahocorasick frees tries recursively and scans child nodes linearly, so limit trie depth and fan-out.
PHRASE_WINDOWS = 1024
DIGIT_BITS = 5


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove repeated passages and return ``(doc_id, n_words, n_removed, kept_text, removed)`` for each input row.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, including in
    the same document. The first occurrence is removed too. ``kept_text`` joins the remaining words with single spaces,
    and ``removed`` lists the removed spans as half-open ``(start, end)`` word offsets.

    Null texts are treated as empty, and texts shorter than a window keep all their words. Duplicate rows count as
    repeats, so all their windows are removed. IDs may be null or duplicated. Empty input returns no rows. Long texts
    are scanned in full, and other columns are ignored regardless of name.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    corpus = ShardedCorpus.of(docs, shard_bytes)
    key_schema = "bucket bigint, keys binary, places binary"
    minimizers = corpus.send(
        partial(_emit_minimizer_keys, window, corpus.buckets), key_schema
    )
    windows = corpus.reply(
        _build_shard_rings(minimizers),
        partial(_emit_window_keys, window, corpus.buckets),
        key_schema,
    )
    passages = corpus.reply(
        _build_shard_rings(windows),
        partial(_extract_shared_passages, window),
        "shard bigint, text string",
    )
    messages = passages.select("shard", "text").union(
        corpus.documents.filter("copies > 1").select("shard", "text")
    )
    result_schema = "n_words bigint, n_removed bigint, kept_text string, removed array<struct<start: bigint, end: bigint>>"
    return expand_to_input_rows(
        corpus.annotate(messages, partial(_remove_shard_repeats, window), result_schema)
    )


def _emit_minimizer_keys(window: int, buckets: int, texts: pa.Array) -> Columns:
    words = TokenizedTexts.of(texts)
    starts = words.window_starts(window)
    minimizers = _compute_minimizers(words.hashes(), window)[starts]
    change_indices = run_starts(minimizers)
    return _emit_distinct_keys(
        minimizers[change_indices], starts[change_indices], buckets
    )


def _emit_window_keys(
    window: int, buckets: int, texts: pa.Array, shared: pa.Table
) -> Columns:
    words = TokenizedTexts.of(texts)
    hashes = words.hashes()
    starts = words.window_starts(window)
    minimizers = _compute_minimizers(hashes, window)
    change_indices = run_starts(minimizers)
    is_shared = np.isin(
        minimizers[change_indices],
        minimizers[from_binary_array(shared["places"], np.int32)[0]],
    )
    starts = starts[
        np.repeat(is_shared, np.diff(change_indices, append=len(minimizers)))[starts]
    ]
    return _emit_distinct_keys(window_hashes(hashes, window)[starts], starts, buckets)


def _compute_minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimum word n-gram hash in each window."""
    ngram_size = min(MINIMIZER_WORDS, window)
    return sliding_window_min(
        window_hashes(hashes, ngram_size), window - ngram_size + 1
    )


def _emit_distinct_keys(keys: np.ndarray, places: np.ndarray, buckets: int) -> Columns:
    """Return each distinct key and its first position in the shard, packed by bucket."""
    distinct_keys, first_indices = np.unique(keys, return_index=True)
    return pack_by_bucket(
        distinct_keys, buckets, places=places[first_indices].astype(np.int32)
    )


def _build_shard_rings(shard_keys: DataFrame) -> DataFrame:
    """For each shard, return the positions of keys shared with other shards and the next shard in each key's ring."""

    def link_shards(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("sender")
        keys, offsets = from_binary_array(bucket["keys"], np.int64)
        shard_ids = np.repeat(
            bucket["sender"].to_numpy().astype(np.int32), np.diff(offsets)
        )
        order = np.argsort(keys, kind="stable")
        group_starts = run_starts(keys[order])
        next_indices = np.roll(order, -1)
        next_indices[np.roll(group_starts, -1) - 1] = order[group_starts]
        successors = np.empty_like(shard_ids)
        successors[order] = shard_ids[next_indices]
        is_shared = successors != shard_ids
        shared_offsets = lengths_to_offsets(list_sums(is_shared, offsets))
        positions = to_binary_array(
            from_binary_array(bucket["places"], np.int32)[0][is_shared], shared_offsets
        )
        return pa.table(
            {
                "shard": bucket["sender"],
                "places": positions,
                "successors": to_binary_array(successors[is_shared], shared_offsets),
            }
        )

    return shard_keys.groupBy("bucket").applyInArrow(
        link_shards, "shard bigint, places binary, successors binary"
    )


def _extract_shared_passages(window: int, texts: pa.Array, shared: pa.Table) -> Columns:
    """Return the text of shared windows, merging consecutive windows with the same target shard into one passage."""
    positions, successors = (
        from_binary_array(shared[name], np.int32)[0].astype(np.int64)
        for name in ("places", "successors")
    )
    order = np.argsort(positions)
    positions = positions[order]
    successors = successors[order]
    first_indices = np.union1d(
        run_starts(positions - np.arange(len(positions))), run_starts(successors)
    )
    lengths = np.diff(first_indices, append=len(positions)) + window - 1
    passages = TokenizedTexts.of(texts).joined(
        concat_ranges(positions[first_indices], lengths), lengths_to_offsets(lengths)
    )
    return {"shard": successors[first_indices], "text": passages}


def _remove_shard_repeats(window: int, texts: pa.Array, received: pa.Table) -> Columns:
    words = TokenizedTexts.of(pa.concat_arrays([texts, *received["text"].chunks]))
    offsets = words.offsets[: len(texts) + 1]
    is_removed = _repeated_word_mask(words, *_find_repeated_phrases(words, window))[
        : offsets[-1]
    ]
    n_words = np.diff(offsets)
    n_removed = list_sums(is_removed, offsets)
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "kept_text": words.joined(
            np.flatnonzero(~is_removed), lengths_to_offsets(n_words - n_removed)
        ),
        "removed": _mask_to_spans(is_removed, offsets),
    }


def _find_repeated_phrases(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of one occurrence of each repeated phrase.

    A phrase is a run of repeated windows that always occur together. Every occurrence of such a window is
    therefore part of an occurrence of the full phrase, and no window is added to an automaton twice.
    """
    starts = words.window_starts(window)
    hashes = window_hashes(words.hashes(), window)[starts]
    _, first_indices, hash_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    next_ids = np.where(np.diff(starts, append=-1) == 1, np.roll(hash_ids, -1), -1)
    expected_next_ids = next_ids[first_indices]
    merges_with_next = (
        (expected_next_ids >= 0)
        & (counts == counts[expected_next_ids])
        & ((first_indices + 1) % PHRASE_WINDOWS > 0)
    )
    merges_with_next[hash_ids[next_ids != expected_next_ids[hash_ids]]] = False
    phrase_ends = np.flatnonzero(~merges_with_next[hash_ids])
    phrase_starts = np.concatenate([[0], phrase_ends + 1])[:-1]
    is_selected = (counts[hash_ids[phrase_starts]] > 1) & (
        first_indices[hash_ids[phrase_starts]] == phrase_starts
    )
    return (
        starts[phrase_starts[is_selected]],
        (phrase_ends - phrase_starts)[is_selected] + window,
    )


def _repeated_word_mask(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a Boolean mask of the words in phrases that the automata match at least twice."""
    encoded, positions, width = _encode_fixed_width(words)
    coverage_deltas = np.zeros(len(positions) + 1, np.int32)
    for batch in slice_by_size(lengths, AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, start in enumerate(positions[starts[batch]], batch.start):
            automaton.add_word(
                encoded[start : start + width * lengths[phrase_id]], phrase_id
            )
        automaton.make_automaton()
        match_ends, phrase_ids = np.fromiter(
            automaton.iter(encoded), np.dtype((np.int64, 2))
        ).T
        is_repeated = np.bincount(phrase_ids)[phrase_ids] > 1
        span_ends = np.searchsorted(positions, match_ends[is_repeated], "right")
        np.add.at(coverage_deltas, span_ends - lengths[phrase_ids[is_repeated]], 1)
        np.add.at(coverage_deltas, span_ends, -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _encode_fixed_width(words: TokenizedTexts) -> tuple[str, np.ndarray, int]:
    """Encode all texts as one string and return it with each word's position and the fixed word width.

    Words are encoded by vocabulary index, so long words cost no more than short ones. The first digit uses a separate
    alphabet to align matches with word boundaries, and an out-of-vocabulary sentinel terminates each text.
    """
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    shifts = np.arange(
        0, len(words.vocabulary).bit_length() + 1, DIGIT_BITS, dtype=np.int32
    )
    digits = (codes[:, None] >> shifts & (1 << DIGIT_BITS) - 1).astype(np.uint8)
    digits[:, 0] += 1 << DIGIT_BITS
    return (
        digits.tobytes().decode(),
        (np.arange(len(words.codes)) + owners(words.counts)) * len(shifts),
        len(shifts),
    )


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert runs of true values to ``(start, end)`` spans relative to the start of each list."""
    bounds = np.union1d(run_starts(mask), offsets)
    is_set = mask[bounds[:-1]]
    starts = bounds[:-1][is_set]
    ends = bounds[1:][is_set]
    base_offsets = offsets[np.searchsorted(offsets, starts, "right") - 1]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))
