"""A unigram word-frequency model, used as a baseline for language model scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import list_sums, iter_text_chunks
from aislewise.llm.documents import document_text
from aislewise.llm.shards import Columns, ShardedCorpus
from aislewise.llm.words import TokenizedTexts
from aislewise.sources.storage import snapshot

END_KEY = 0
SMOOTHING = 0.5


@dataclass(frozen=True)
class WordFrequencies:
    """Token counts as ``(key, value)`` rows, keyed by 64-bit token hash.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-text token.
    """

    counts: DataFrame
    tokens: int
    distinct_tokens: int

    @classmethod
    def fit(cls, docs: DataFrame) -> WordFrequencies:
        """Count tokens across all rows. A null text yields only the end-of-text token; empty input yields no tokens."""
        partial_counts = docs.select(document_text()).mapInArrow(
            _count_tokens, "key bigint, value bigint"
        )
        counts = snapshot(
            partial_counts.groupBy("key").agg(F.sum("value").alias("value"))
        )
        total_tokens, distinct_tokens = counts.select(
            F.sum("value"), F.count("*")
        ).first()
        return cls(
            counts.withColumn("value", F.col("value").cast("double")),
            total_tokens or 0,
            distinct_tokens,
        )

    def annotate(self, corpus: ShardedCorpus) -> DataFrame:
        """Compute ``n_tokens``, ``n_known`` and ``base_score`` (the log10 probability) for each text.

        Uses additive smoothing: each known token gets a pseudocount of 0.5, and all out-of-vocabulary tokens share one.
        """
        smoothed_total = self.tokens + SMOOTHING * (self.distinct_tokens + 1)

        def summarise(counts: np.ndarray, offsets: np.ndarray) -> Columns:
            return {
                "n_tokens": np.diff(offsets),
                "n_known": list_sums(counts > 0, offsets),
                "base_score": list_sums(
                    np.log10((counts + SMOOTHING) / smoothed_total), offsets
                ),
            }

        schema = "n_tokens bigint, n_known bigint, base_score double"
        return corpus.look_up(
            _token_keys, lambda requested_keys: self.counts, summarise, schema
        )


def _token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], END_KEY)
    return keys, words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        keys = np.concatenate(
            [_token_keys(chunk)[0] for chunk in iter_text_chunks(batch["text"])]
        )
        yield pa.record_batch(
            list(np.unique(keys, return_counts=True)), names=["key", "value"]
        )
