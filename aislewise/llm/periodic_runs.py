"""Detect and collapse consecutive repeats in text, such as those produced by looping generators and scrapers.

A *run* is a maximal span of words with smallest period q: words q apart are identical, and the span cannot be extended
with that period. A run of length L has L - q consecutive positions i where word i equals word i + q. For each period it
is therefore enough to sample every (L - q)-th position, where L is the minimum run length. This gives a harmonic grid
of about n log n positions for n words. Each is extended in both directions by querying the text's run-length grammar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.llm.arrays import (
    to_list_array,
    owners,
    slice_by_size,
    concat_ranges,
    run_starts,
    split_batches,
)
from aislewise.llm.documents import document_id, document_text
from aislewise.llm.recompression import BACKWARD, FORWARD, Grammar
from aislewise.llm.words import TokenizedTexts

# Number of grid positions checked per chunk.
MAX_GRID_POSITIONS = 1 << 20

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
             n_dropped bigint, collapsed_text string"""


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for reporting a run: at least ``min_words`` words and at least ``min_copies`` full periods."""

    min_words: int = 6
    min_copies: int = 4

    def __post_init__(self):
        if self.min_copies < 2:
            raise ValueError("A run holds its period at least twice")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_copies * periods)


def find_periodic_runs(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return ``(doc_id, n_words, runs, n_dropped, collapsed_text)`` for every row, in one scan without a shuffle.

    ``runs`` lists ``(start, length, period)`` in words, sorted by zero-based start and then period; runs may overlap. A
    word is dropped if it falls after the first period of any run containing it. The rest are joined by single spaces.

    Null or empty text gives no words, no runs and an empty collapsed text. Long texts are searched in full, using
    memory proportional to their length. IDs may be null or duplicated, duplicate rows each get a result, empty input
    gives empty output, and all other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = TokenizedTexts.of(batch["text"])
            text_indices, starts, lengths, periods = _find_runs(words, config)
            runs = pa.StructArray.from_arrays(
                [starts, lengths, periods], ["start", "length", "period"]
            )
            run_offsets = words.offsets[text_indices] + starts
            size = len(words.codes) + 1
            coverage_deltas = np.bincount(
                run_offsets + periods, minlength=size
            ) - np.bincount(run_offsets + lengths, minlength=size)
            retained_indices = np.flatnonzero(coverage_deltas.cumsum()[:-1] == 0)
            retained_offsets = np.searchsorted(retained_indices, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "runs": to_list_array(
                        runs, np.searchsorted(text_indices, np.arange(len(batch) + 1))
                    ),
                    "n_dropped": words.counts - np.diff(retained_offsets),
                    "collapsed_text": words.joined(retained_indices, retained_offsets),
                }
            )

    return docs.select(document_id(), document_text()).mapInArrow(
        collapse, _RESULT_SCHEMA
    )


def _find_runs(
    words: TokenizedTexts, config: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start, length and period of each run, sorted by text, start and period.

    All texts share one grammar. Unique sentinel terminals around each text stop extensions at text boundaries.
    """
    sentinels = len(words.vocabulary) + np.arange(len(words.offsets))
    sequence = np.insert(words.codes, words.offsets, sentinels)
    text_starts = words.offsets[:-1] + np.arange(1, len(words.offsets))
    grammar = Grammar(sequence)
    run_chunks = [np.empty((3, 0), np.int64)]
    for positions, periods in _iter_candidates(
        sequence, text_starts, words.counts, config
    ):
        starts = positions - grammar.common_extensions(
            positions - 1, positions + periods - 1, BACKWARD
        )
        ends = (
            positions
            + periods
            + 1
            + grammar.common_extensions(positions + 1, positions + periods + 1, FORWARD)
        )
        meets_min_length = ends - starts >= config.shortest(periods)
        run_chunks.append(
            _deduplicate_runs(np.stack([starts, ends, periods])[:, meets_min_length])
        )
    runs = _deduplicate_runs(np.hstack(run_chunks))
    starts, ends, periods = runs[:, np.lexsort(runs[[2, 0]])]
    text_indices = np.searchsorted(text_starts, starts, "right") - 1
    return text_indices, starts - text_starts[text_indices], ends - starts, periods


def _iter_candidates(
    sequence: np.ndarray,
    text_starts: np.ndarray,
    word_counts: np.ndarray,
    config: RepetitionConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(positions, periods)`` for the grid positions whose word equals the word one period later."""
    max_periods = np.where(
        word_counts >= config.min_words, word_counts // config.min_copies, 0
    )
    text_indices = owners(max_periods)
    periods = concat_ranges(1, max_periods)
    strides = config.shortest(periods) - periods
    n_samples = (word_counts[text_indices] - periods) // strides
    origins = text_starts[text_indices] - 1
    for chunk in slice_by_size(n_samples, MAX_GRID_POSITIONS):
        origin, stride, period = (
            np.repeat(values[chunk], n_samples[chunk])
            for values in (origins, strides, periods)
        )
        positions = origin + stride * concat_ranges(1, n_samples[chunk])
        matches = np.flatnonzero(sequence[positions] == sequence[positions + period])
        yield positions[matches], period[matches]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period per ``(start, end)``. Multiples of a run's period find it again with the same bounds."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, run_starts(runs[0] << 32 | runs[1])]
