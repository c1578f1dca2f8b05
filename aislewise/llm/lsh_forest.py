"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

In each tree, a set is labelled with eight one-byte MinHash values. Two sets with Jaccard similarity ``s`` share their
first ``d`` bytes with probability at least ``s ** d``. Sorting by label gives an implicit prefix trie: the sets under a
node are contiguous, and a set's longest prefix match is with its predecessor or successor.

Each set probes upward from its leaves, shortening its prefix by one byte in one tree at a time. Where it stops depends
on its collision count (the ``company`` column): the number of other sets under its largest node. Each collision counts
as a similar set that could still be missed, so a set with a thousand collisions keeps probing until its per-pair miss
probability is a thousand times lower than that of a set with one.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import number
from aislewise.llm.arrays import mix64, slice_by_size
from aislewise.operators.joins import Lookup
from aislewise.sources.storage import materialize_with_metric, snapshot

LABEL_BYTES = 8
# Number of elements hashed per chunk, sized to fit in the CPU cache.
CACHED_ELEMENTS = 50_000
# Sets of at least this size are assumed to have matches whose similarity is exactly the threshold.
LARGE_SET = 64


class ProbeStep(NamedTuple):
    """A step that shortens the prefix in ``tree`` to ``depth`` bytes. ``risk`` is the miss probability before it."""

    tree: int
    depth: int
    risk: float


@dataclass(frozen=True)
class LshForest:
    """Finds each pair whose similarity is at least ``threshold`` with probability at least ``recall``.

    For a set with many matches, the recall target applies to finding all of them.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if 1 - (1 - self.threshold) ** self.trees < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}"
            )

    def labels(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of tree labels for each set of 64-bit hashes. Sets must be non-empty."""
        multipliers = (
            mix64(np.arange(1, self.trees * LABEL_BYTES + 1, dtype=np.uint64)) >> 32 | 1
        ).astype(np.uint32)
        hashes32 = (mix64(elements) >> 32 | 1).astype(np.uint32)
        minhashes = np.empty((len(offsets) - 1, len(multipliers)), np.uint64)
        for rows in slice_by_size(np.diff(offsets), CACHED_ELEMENTS):
            chunk = hashes32[offsets[rows.start] : offsets[rows.stop]]
            starts = offsets[rows] - offsets[rows.start]
            for column, multiplier in enumerate(multipliers):
                minhashes[rows, column] = np.minimum.reduceat(
                    chunk * multiplier, starts
                )
        return mix64(minhashes).astype(np.uint8).view(np.int64)

    def stop_depths(self, size: int, n_collisions: int = 1) -> np.ndarray:
        """Return the shortest prefix length to probe in each tree, given a set's size and collision count."""
        depths = np.full(self.trees, LABEL_BYTES)
        for step in self._steps(size):
            if n_collisions * step.risk <= 1 - self.recall:
                break
            depths[step.tree] = step.depth
        return depths

    def shared_nodes(
        self, sets: DataFrame, materialize: Callable[[DataFrame], DataFrame] = snapshot
    ) -> DataFrame:
        """Return ``(set_id, tree, depth, anchor, company)`` for nodes where sets ``(set_id, size, labels)`` collide.

        ``anchor`` is the smallest set ID at the node. The probe steps required for all sets run in a single pass over
        the sorted tries, which are range-partitioned regardless of node boundaries, so nodes can be arbitrarily large.
        Each later level includes only the sets still below the recall target, given their collision count so far.
        """
        sort_keys = ("tree", "label", "set_id")
        leaves = sets.select(
            "set_id", "size", F.posexplode("labels").alias("tree", "label")
        )
        tries = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        probes = materialize(
            tries.mapInArrow(
                self._ascend, "set_id bigint, tree int, depth int, prefix bigint"
            )
        )
        levels = [_find_collisions(probes, materialize)]
        extra_steps = [
            step for step in self._steps(LARGE_SET) if step.risk <= 1 - self.recall
        ]
        for start in range(0, len(extra_steps), self.trees):
            next_probes = self._shortened(
                sets, levels[-1], extra_steps[start : start + self.trees]
            )
            probes, count = materialize_with_metric(
                next_probes, F.count("*"), materialize
            )
            if not count:
                break
            levels.append(_find_collisions(probes, materialize))
        return reduce(DataFrame.union, levels)

    def _steps(self, size: int) -> Iterator[ProbeStep]:
        """Yield the probe steps from the leaves to depth 1, assuming the least similar match possible for this size."""
        similarity = self._weakest_link(size)
        depths = np.full(self.trees, LABEL_BYTES)
        for depth in range(LABEL_BYTES - 1, 0, -1):
            for tree in range(self.trees):
                yield ProbeStep(tree, depth, float(np.prod(1 - similarity**depths)))
                depths[tree] = depth

    def _shortened(
        self, sets: DataFrame, previous_level: DataFrame, steps: list[ProbeStep]
    ) -> DataFrame:
        """Return the nodes each set in ``previous_level`` reaches by taking the steps its collision count requires."""
        step_exprs = (
            f"struct({tree} as tree, {depth} as depth, {number(risk)} as risk)"
            for tree, depth, risk in steps
        )
        collision_counts = previous_level.groupBy("set_id").agg(
            F.max("company").alias("company")
        )
        return (
            collision_counts.filter(F.col("company") * steps[0].risk > 1 - self.recall)
            .join(sets.select("set_id", "labels"), "set_id")
            .selectExpr("*", f"inline(array({', '.join(step_exprs)}))")
            .filter(F.col("company") * F.col("risk") > 1 - self.recall)
            .selectExpr(
                "set_id",
                "tree",
                "depth",
                f"shiftright(labels[tree], 8 * ({LABEL_BYTES} - depth)) as prefix",
            )
        )

    def _ascend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep leaves that collide by their stop depth, and those at batch boundaries, whose neighbour is unknown."""
        depths_by_size = np.array(
            [self.stop_depths(size) for size in range(1, LARGE_SET + 1)]
        )
        for batch in filter(len, batches):
            tree, label, size = (
                batch[name].to_numpy() for name in ("tree", "label", "size")
            )
            diff_bits = (label[1:] ^ label[:-1]).view(np.uint64)
            match_lengths = sum(
                diff_bits >> 8 * shift == 0 for shift in range(LABEL_BYTES)
            ) * (tree[1:] == tree[:-1])
            longest_match = np.maximum(
                np.append(match_lengths, LABEL_BYTES),
                np.append(LABEL_BYTES, match_lengths),
            )
            is_candidate = (
                longest_match >= depths_by_size[np.minimum(size, LARGE_SET) - 1, tree]
            )
            # The stop depth varies with set size, so group all sets at the shallowest one.
            depth = depths_by_size[-1, tree].astype(np.int32)
            node = {
                "tree": tree,
                "depth": depth,
                "prefix": label >> 8 * (LABEL_BYTES - depth),
            }
            yield pa.record_batch({"set_id": batch["set_id"], **node}).filter(
                is_candidate
            )

    def _weakest_link(self, size: int) -> float:
        """Return the lowest Jaccard similarity at or above the threshold that a set of this size can have."""
        if size >= LARGE_SET:
            return self.threshold
        threshold = Fraction(str(self.threshold))
        return min(
            overlap / math.floor(overlap / threshold)
            for overlap in range(math.ceil(threshold * size), size + 1)
        )


def _find_collisions(
    probes: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    node_keys = ["tree", "depth", "prefix"]
    nodes = probes.groupBy(*node_keys).agg(
        F.min("set_id").alias("anchor"), (F.count("*") - 1).alias("company")
    )
    shared_nodes = Lookup.stored(nodes.filter("company > 0"), materialize)
    return shared_nodes.join(probes, node_keys).select(
        "set_id", "tree", "depth", "anchor", "company"
    )
