"""Text scoring with context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions, most significant bit first. Each decision has a context tree over the
preceding bytes. A node mixes the Krichevsky-Trofimov (KT) estimate from its own counts with its children's prediction,
weighted by their likelihoods on the training data. The root is therefore a mixture over all context lengths.

The model is a distributed table of n-gram counts. Each n-gram is packed into an integer, with the context in the high
bytes (most recent first) and the predicted byte in the lowest, so the n-grams under any node are contiguous when
sorted. Subtrees rooted at depth two are evaluated in separate tasks; only the top two levels, at most 65,792 nodes,
are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    from_binary_array,
    list_sums,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_starts,
    split_batches,
)
from aislewise.llm.documents import document_text
from aislewise.llm.shards import Columns, ShardedCorpus, expand_to_input_rows
from aislewise.sources.storage import snapshot

# This byte never occurs in UTF-8. It pads the context before a text and is predicted as the end-of-text marker.
BOUNDARY = 0xFF
SUBTREE_DEPTH = 2
MAX_DEPTH = 6
SHARD_BYTES = 8 << 20
GRAMS_PER_TASK = 500_000


class Nodes(NamedTuple):
    """One level of the trees. Each key is a decision id (a 1, then the byte's earlier bits) followed by the context."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray


@dataclass(frozen=True)
class ContextTreeModel:
    """Byte-level context-tree weighting model. ``grams`` has the columns ``(gram, count)``.

    At the root, ``P(1) = base + scale * P_subtree(1)``, with both arrays indexed by decision and most recent byte.
    """

    depth: int
    grams: DataFrame
    base: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, depth: int = 4) -> ContextTreeModel:
        """Fit the model by counting each byte in its ``depth``-byte context. ASCII letters are lowercased.

        Null texts are treated as empty, and rows are not deduplicated. Empty input gives a uniform byte distribution.
        """
        if not SUBTREE_DEPTH <= depth <= MAX_DEPTH:
            raise ValueError(
                f"The depth must be from {SUBTREE_DEPTH} to {MAX_DEPTH} bytes"
            )
        partial_counts_df = docs.select(document_text()).mapInArrow(
            partial(_count_grams, depth), "gram long, count long"
        )
        grams_df = snapshot(
            partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count"))
        )

        def compute_subtree_roots(table: pa.Table) -> pa.Table:
            grams, counts = _sum_counts_by_gram(
                table["gram"].to_numpy(), table["count"].to_numpy()
            )
            return pa.concat_tables(
                pa.table(_evaluate_subtrees(grams, counts, depth, bit)[0]._asdict())
                for bit in range(8)
            )

        roots_df = _group_by_subtree(grams_df, depth, grams_df.count()).applyInArrow(
            compute_subtree_roots,
            "keys bigint, zeros bigint, ones bigint, log_weighted double",
        )
        parent_sums_df = roots_df.groupBy(F.shiftright("keys", 8)).agg(
            F.min("keys").alias("keys"),
            *[F.sum(name).alias(name) for name in Nodes._fields[1:]],
        )
        parent_sums = parent_sums_df.toArrow().sort_by("keys")
        return cls(
            depth,
            grams_df,
            *_top_mixture(
                Nodes(*(parent_sums[name].to_numpy() for name in Nodes._fields))
            ),
        )

    def score(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
        """Return ``(doc_id, n_bytes, log10_probability, bits_per_byte)`` per row, counting end-of-text as one byte.

        Null texts are scored as empty, and long texts are not truncated. Ids may be null or duplicated, and every
        duplicate row gets a score. Empty input returns no rows. Other columns are ignored regardless of name.
        """
        return expand_to_input_rows(self.annotate(ShardedCorpus.of(docs, shard_bytes)))

    def annotate(self, corpus: ShardedCorpus) -> DataFrame:
        """Compute the ``score`` columns for an already sharded corpus, so other operators can share its shards."""
        depth = self.depth

        def compute_code_lengths(table: pa.Table) -> pa.Table:
            grams, counts = _sum_counts_by_gram(
                table["gram"].to_numpy(), table["count"].to_numpy()
            )
            bits = np.zeros(len(grams))
            for bit in range(8):
                mixture_keys = _decision_ids(grams, bit) << 8 | grams >> 8 * depth
                prob_one = (
                    base[mixture_keys]
                    + scale[mixture_keys]
                    * _evaluate_subtrees(grams, counts, depth, bit)[1]
                )
                bits -= np.log2(np.where(grams >> bit & 1, prob_one, 1 - prob_one))
            return pa.table({"key": grams, "value": bits})

        def build_lookup_table(keys_df: DataFrame) -> DataFrame:
            # Add n-grams unseen in training with a count of 0, which leaves the estimates unchanged.
            grams_df = self.grams.union(keys_df.select("key", F.lit(0).cast("bigint")))
            estimated_rows = max(self.grams.count(), corpus.buckets * GRAMS_PER_TASK)
            return _group_by_subtree(grams_df, depth, estimated_rows).applyInArrow(
                compute_code_lengths, "key bigint, value double"
            )

        base, scale = self.base, self.scale
        schema = "n_bytes bigint, log10_probability double, bits_per_byte double"
        return corpus.look_up(
            partial(_extract_grams, depth),
            build_lookup_table,
            _summarise_scores,
            schema,
        )


def _extract_grams(depth: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams and per-text offsets, with one n-gram per byte plus one for the end-of-text marker."""
    text_bytes, offsets = from_binary_array(pc.ascii_lower(texts))
    lengths = np.diff(offsets)
    stream = np.insert(text_bytes, np.repeat(offsets, depth), BOUNDARY)
    # Read the 8-byte window ending at each predicted byte as little-endian, so later bytes are more significant.
    padded = np.concatenate([np.zeros(7, np.uint8), stream])
    windows = np.ndarray(len(stream), "<u8", padded, strides=(1,))
    grams = (windows << 8 >> 64 - 8 * depth << 8 | windows >> 56).view(np.int64)
    is_target = np.ones(len(stream), bool)
    is_target[:depth] = False
    is_target[
        concat_ranges(
            lengths_to_offsets(lengths + depth)[1:] + 1,
            np.full(len(lengths), depth - 1),
        )
    ] = False
    return grams[is_target], lengths_to_offsets(lengths + 1)


def _count_grams(
    depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing when the buffer exceeds ``GRAMS_PER_TASK`` entries."""
    grams = counts = np.empty(0, np.int64)
    for batch in split_batches(batches):
        new_grams, new_counts = np.unique(
            _extract_grams(depth, batch["text"])[0], return_counts=True
        )
        grams, counts = _sum_counts_by_gram(
            np.concatenate([grams, new_grams]), np.concatenate([counts, new_counts])
        )
        if len(grams) > GRAMS_PER_TASK:
            yield pa.record_batch({"gram": grams, "count": counts})
            grams, counts = grams[:0], counts[:0]
    yield pa.record_batch({"gram": grams, "count": counts})


def _sum_counts_by_gram(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams, kind="stable")
    starts = run_starts(grams[order])
    return grams[order[starts]], np.add.reduceat(counts[order], starts)


def _group_by_subtree(
    grams_df: DataFrame, depth: int, estimated_rows: int
) -> GroupedData:
    """Bucket n-grams by subtree hash. A subtree has one row per distinct n-gram, regardless of context frequency."""
    num_tasks = max(
        grams_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(estimated_rows / GRAMS_PER_TASK),
    )
    subtree_key = F.shiftright("gram", 8 * (depth + 1 - SUBTREE_DEPTH))
    return grams_df.withColumn(
        "task", F.pmod(F.xxhash64(subtree_key), F.lit(num_tasks))
    ).groupBy("task")


def _decision_ids(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams & 0xFF | 0x100) >> bit + 1


def _evaluate_subtrees(
    grams: np.ndarray, counts: np.ndarray, depth: int, bit: int
) -> tuple[Nodes, np.ndarray]:
    """Return the subtree roots for one bit and their ``P(1)`` in each n-gram's context. ``grams`` must be sorted."""
    decisions = _decision_ids(grams, bit)
    order = np.argsort(decisions.astype(np.uint8), kind="stable")
    ones = counts * (grams >> bit & 1)
    # Treat the n-grams as zero-likelihood children of the leaves, so each leaf uses only its own KT estimate.
    keys = decisions << 8 * depth | grams >> 8
    level = Nodes(
        keys[order], (counts - ones)[order], ones[order], np.full(len(grams), -np.inf)
    )
    node_indices, prob_one = np.argsort(order), 0.0
    for shift_bits in [0] + [8] * (depth - SUBTREE_DEPTH):
        level, parent_indices, kt_weights = _build_parent_level(level, shift_bits)
        node_indices = parent_indices[node_indices]
        prob_one = (kt_weights * _kt_estimate(level))[node_indices] + (1 - kt_weights)[
            node_indices
        ] * prob_one
    return level, prob_one


def _build_parent_level(
    children: Nodes, shift_bits: int = 8
) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """Return the parent nodes, each child's parent index, and the mixture weight of each parent's KT estimate."""
    keys = children.keys >> shift_bits
    starts = run_starts(keys)
    zeros, ones, log_children = (
        np.add.reduceat(values, starts) for values in children[1:]
    )
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    log_total = np.logaddexp(log_kt, log_children)
    num_components = np.where(np.isneginf(log_children), 1, 2)
    parents = Nodes(keys[starts], zeros, ones, log_total - np.log(num_components))
    return (
        parents,
        owners(np.diff(starts, append=len(keys))),
        np.exp(log_kt - log_total),
    )


def _kt_estimate(nodes: Nodes) -> np.ndarray:
    return (nodes.ones + 0.5) / (nodes.zeros + nodes.ones + 1)


def _top_mixture(subtrees: Nodes) -> tuple[np.ndarray, np.ndarray]:
    """Collapse depths one and zero into ``base`` and ``scale``. Unseen nodes pass their child's prediction through."""
    base, scale = np.zeros(1 << 16), np.ones(1 << 16)
    level = subtrees
    for num_nodes in (1 << 16, 1 << 8):
        level, _, kt_weights = _build_parent_level(level)
        kt_terms = np.zeros((num_nodes, 1))
        child_weights = np.ones((num_nodes, 1))
        kt_terms[level.keys, 0], child_weights[level.keys, 0] = (
            kt_weights * _kt_estimate(level),
            1 - kt_weights,
        )
        base = kt_terms + child_weights * base.reshape(num_nodes, -1)
        scale = child_weights * scale.reshape(num_nodes, -1)
    return base.ravel(), scale.ravel()


def _log_gamma(values: np.ndarray) -> np.ndarray:
    dict_array = pa.array(values).dictionary_encode()
    return np.array([math.lgamma(value) for value in dict_array.dictionary.to_numpy()])[
        dict_array.indices.to_numpy()
    ]


def _summarise_scores(bits: np.ndarray, offsets: np.ndarray) -> Columns:
    total_bits = list_sums(bits, offsets)
    lengths = np.diff(offsets)
    return {
        "n_bytes": lengths,
        "log10_probability": -total_bits * math.log10(2),
        "bits_per_byte": total_bits / lengths,
    }
