"""Frequent itemset mining for all basket groups at once.

Each partition builds an inverted index from items to baskets. Candidate itemsets are joined to the index and counted
by intersecting bitmaps, and only the counts are aggregated (count distribution; Agrawal and Shafer, 1996). A hot item,
customer or segment therefore does not cause task skew.

Itemsets and candidates stay in DataFrames throughout. Frequent itemsets that differ only in their last item are merged
into candidate groups (``families``): a prefix (``stem``) and the items that may extend it (``endings``). A group's
candidates are the prefix plus one extension or, if the group is small enough to count exhaustively (``whole``), the
prefix plus any non-empty subset of its extensions, which saves further scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.functions.numbers import as_fraction
from aislewise.functions.sql import integers
from aislewise.operators.joins import Lookup
from aislewise.operators.segments import MAX_SEGMENTS
from aislewise.sources.storage import materialize, materialize_with_metric
from aislewise.sources.tables import collect_at_most, create_small_df

# Each scan speculatively counts about this many candidates per label, before their subsets are known to be frequent.
LOOKAHEAD_CANDIDATES = 1 << 16
MAX_WHOLE_ENDINGS = 12
FAMILIES_PER_PAGE = 512
# A task flushes its partial counts once it holds more than this many counters.
MAX_COUNTERS = 1 << 22
# Basket indices within a block must fit in 16 bits.
BASKETS_PER_BLOCK = 1 << 16

_BLOCK_SCHEMA = pa.schema(
    {
        "label": pa.int32(),
        "left_out": pa.string(),
        "baskets": pa.int32(),
        "items": pa.list_(pa.string()),
        "counts": pa.list_(pa.int64()),
        "holders": pa.binary(),
    }
)


@dataclass(frozen=True)
class BasketIndex:
    """An inverted index for fast support counting: single-label ``blocks``, and basket ``totals`` per label.

    ``left_out`` counts excluded rows by reason: ``malformed`` (null items), or else ``unlabelled`` (null label).
    """

    blocks: DataFrame
    totals: Mapping[int, int]
    left_out: Mapping[str, int]
    by: str | None

    @classmethod
    def build(cls, baskets: DataFrame, by: str | None = None) -> BasketIndex:
        """Index baskets of distinct ``items`` in one scan, grouped by the integer column ``by`` if it is given."""
        baskets = baskets.select(
            (F.col(by) if by else F.lit(0)).cast("int").alias("label"), "items"
        )
        blocks = materialize(
            baskets.mapInArrow(_build_index_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        )
        sizes = blocks.groupBy("label", "left_out").agg(F.sum("baskets"))
        totals = {}
        excluded_counts = {"malformed": 0, "unlabelled": 0}
        for label, reason, size in collect_at_most(
            sizes, MAX_SEGMENTS + len(excluded_counts), "groups of baskets"
        ):
            (excluded_counts if reason else totals)[reason or label] = size
        return cls(
            blocks.where("label is not null").drop("left_out"),
            totals,
            excluded_counts,
            by,
        )

    def sizes(self) -> DataFrame:
        """Return the number of ``baskets`` in each group."""
        return self._named(
            create_small_df(
                self.blocks.sparkSession,
                self.totals.items(),
                "label int, baskets bigint",
            )
        )

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` containing each ``item`` per group, alongside the group's ``total``."""
        return self._named(
            self._item_counts().withColumn("total", _lookup_by_label(self.totals))
        )

    def frequent_itemsets(
        self, min_support: float, max_length: int | None = None, min_baskets: int = 1
    ) -> DataFrame:
        """Return every sorted ``itemset`` with ``baskets / total >= min_support``, compared as exact fractions.

        Groups with fewer than ``min_baskets`` are skipped, because in a tiny group every subset of a basket is frequent.
        """
        if not 0 < min_support <= 1:
            raise ValueError("The minimum support must be above 0 and at most 1")
        eligible_totals = {
            label: total for label, total in self.totals.items() if total >= min_baskets
        }
        min_count = _lookup_by_label(
            {
                label: math.ceil(as_fraction(min_support) * n)
                for label, n in eligible_totals.items()
            }
        )
        frequent_items = self._item_counts().where(F.col("baskets") >= min_count)
        level = frequent_items.selectExpr(
            "label", "array(item) as itemset", "baskets", "false as whole"
        )
        levels = []
        while True:
            level, num_extendable = materialize_with_metric(
                level, F.expr("count_if(not whole)")
            )
            levels.append(level)
            if not num_extendable or len(levels) == max_length:
                break
            budget = LOOKAHEAD_CANDIDATES * len(eligible_totals) // num_extendable
            candidate_groups = _generate_candidate_groups(
                level.where("not whole"),
                min(max(budget.bit_length() - 1, 1), MAX_WHOLE_ENDINGS),
            )
            level = self._count(candidate_groups, num_extendable, min_count)
        itemsets = (
            reduce(DataFrame.union, levels)
            .drop("whole")
            .withColumn("total", _lookup_by_label(self.totals))
        )
        return self._named(
            itemsets.where(F.size("itemset") <= max_length) if max_length else itemsets
        )

    def count(self, itemsets: DataFrame) -> DataFrame:
        """Count the ``baskets`` containing each distinct ``itemset`` per group. Only zero counts are omitted."""
        candidate_groups, num_groups = materialize_with_metric(
            _group_by_prefix(itemsets).withColumn("whole", F.lit(False)), F.count("*")
        )
        labelled_groups = candidate_groups.withColumn(
            "label", F.explode(F.expr(integers(self.totals)))
        )
        return self._named(
            self._count(labelled_groups, num_groups, F.lit(1)).drop("whole")
        )

    def _item_counts(self) -> DataFrame:
        entries = self.blocks.selectExpr(
            "label", "inline(arrays_zip(items, counts)) as (item, count)"
        )
        return entries.groupBy("label", "item").agg(F.sum("count").alias("baskets"))

    def _count(
        self, candidate_groups: DataFrame, max_groups: int, min_count: Column
    ) -> DataFrame:
        """Return ``(label, itemset, baskets, whole)`` for candidates that occur in at least ``min_count`` baskets.

        Each block is joined to its label's pages of candidate groups. Candidates are identified by position in the page.
        """
        page = F.pmod(F.hash("stem"), F.lit(max_groups // FAMILIES_PER_PAGE + 1)).alias(
            "page"
        )
        group_list = F.collect_list(F.struct("stem", "endings", "whole")).alias(
            "families"
        )
        pages = Lookup.stored(candidate_groups.groupBy("label", page).agg(group_list))
        partial_counts = pages.join(self.blocks, "label").mapInArrow(
            _count_candidates_by_page,
            "label int, page int, family int, choice int, baskets bigint",
        )
        counts = partial_counts.groupBy("label", "page", "family", "choice").agg(
            F.sum("baskets").alias("baskets")
        )
        indexed_groups = pages.table.selectExpr(
            "label", "page", "posexplode(families) as (family, its)"
        )
        extensions_sql = "filter(its.endings, (item, place) -> if(its.whole, bit_get(choice, place) = 1, place = choice))"
        return (
            counts.where(F.col("baskets") >= min_count)
            .join(indexed_groups, ["label", "page", "family"])
            .selectExpr(
                "label",
                f"concat(its.stem, {extensions_sql}) as itemset",
                "baskets",
                "its.whole",
            )
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("label", self.by) if self.by else df.drop("label")


def _lookup_by_label(values: Mapping[int, int]) -> Column:
    return F.expr(
        f"map_from_arrays({integers(values)}, {integers(values.values(), 'bigint')})[label]"
    )


def _group_by_prefix(itemsets: DataFrame, *keys: str) -> DataFrame:
    """Group itemsets by prefix and collect their last items. The support threshold bounds the size of each group."""
    prefix = F.expr("slice(itemset, 1, size(itemset) - 1) as stem")
    return itemsets.groupBy(*keys, prefix).agg(
        F.expr("sort_array(collect_set(element_at(itemset, -1))) as endings")
    )


def _generate_candidate_groups(
    frequent_itemsets: DataFrame, max_exhaustive_extensions: int
) -> DataFrame:
    """Use each frequent itemset as a new prefix, extended by the last items of later itemsets in its prefix group."""
    return (
        _group_by_prefix(frequent_itemsets, "label")
        .selectExpr(
            "*", "posexplode(slice(endings, 1, size(endings) - 1)) as (place, item)"
        )
        .selectExpr(
            "label",
            "array_append(stem, item) as stem",
            "slice(endings, place + 2, size(endings)) as endings",
        )
        .withColumn("whole", F.size("endings") <= max_exhaustive_extensions)
    )


def _build_index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one block per label and chunk of baskets, with its items, their counts and each item's basket indices."""
    for chunk in _rebatch(batches):
        valid_rows = chunk.drop_null()
        num_malformed = chunk["items"].null_count
        blocks = [
            {"left_out": "malformed", "baskets": num_malformed},
            {
                "left_out": "unlabelled",
                "baskets": len(chunk) - len(valid_rows) - num_malformed,
            },
        ]
        for label in pc.unique(valid_rows["label"]).to_pylist():
            baskets = (
                valid_rows["items"]
                .filter(pc.equal(valid_rows["label"], label))
                .combine_chunks()
            )
            encoded_items = baskets.flatten().dictionary_encode()
            codes = encoded_items.indices.to_numpy()
            basket_indices = (
                baskets.value_parent_indices()
                .to_numpy()[codes.argsort()]
                .astype(np.uint16)
            )
            item_fields = {
                "items": encoded_items.dictionary.to_pylist(),
                "counts": np.bincount(codes),
            }
            blocks.append(
                {
                    "label": label,
                    "baskets": len(baskets),
                    **item_fields,
                    "holders": basket_indices.tobytes(),
                }
            )
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, num_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), BASKETS_PER_BLOCK):
            batch_slice = batch.slice(start, BASKETS_PER_BLOCK)
            if num_rows + len(batch_slice) > BASKETS_PER_BLOCK:
                yield pa.Table.from_batches(pending)
                pending, num_rows = [], 0
            pending.append(batch_slice)
            num_rows += len(batch_slice)
    if pending:
        yield pa.Table.from_batches(pending)


def _count_candidates_by_page(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each page's candidate counts over the blocks joined to it."""
    sums, num_counters = {}, 0
    for joined_row in (row for batch in batches for row in batch.to_struct_array()):
        page_key, counts = (
            joined_row["label"].as_py(),
            joined_row["page"].as_py(),
        ), _count_in_block(joined_row)
        if page_key in sums:
            sums[page_key] = [acc + x for acc, x in zip(sums[page_key], counts)]
            continue
        sums[page_key], num_counters = counts, num_counters + sum(map(len, counts))
        if num_counters > MAX_COUNTERS:
            yield from _counts_to_batches(sums)
            sums, num_counters = {}, 0
    yield from _counts_to_batches(sums)


def _counts_to_batches(
    sums: Mapping[tuple[int, int], list[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for (label, page), counts in sums.items():
        nonzero_indices = [np.flatnonzero(group_counts) for group_counts in counts]
        group_indices = np.repeat(
            np.arange(len(counts)), [len(indices) for indices in nonzero_indices]
        )
        key_columns = np.array(
            np.broadcast_arrays(
                label, page, group_indices, np.concatenate(nonzero_indices)
            ),
            np.int32,
        )
        basket_counts = np.concatenate(counts)
        yield pa.record_batch(
            [*key_columns, basket_counts[basket_counts > 0]],
            names=["label", "page", "family", "choice", "baskets"],
        )


def _count_in_block(joined_row: pa.StructScalar) -> list[np.ndarray]:
    """Return support counts per candidate group, indexed by extension position (or by bitmask in exhaustive groups)."""
    prefixes, extensions, exhaustive_flags = joined_row["families"].values.flatten()
    candidate_items = pc.unique(
        pa.concat_arrays([prefixes.flatten(), extensions.flatten()])
    )
    codes = np.repeat(
        pc.index_in(joined_row["items"].values, candidate_items).fill_null(-1),
        joined_row["counts"].values,
    )
    basket_indices = np.frombuffer(joined_row["holders"].as_buffer(), dtype=np.uint16)[
        codes >= 0
    ]
    bitmaps = np.zeros(
        (len(candidate_items), -(-joined_row["baskets"].as_py() // 64)), dtype=np.uint64
    )
    np.bitwise_or.at(
        bitmaps,
        (codes[codes >= 0], basket_indices // 64),
        np.uint64(1) << (basket_indices % 64),
    )

    def encode_items(item_lists: pa.ListArray) -> list[np.ndarray]:
        return np.split(
            pc.index_in(item_lists.flatten(), candidate_items).to_numpy(),
            np.cumsum(item_lists.value_lengths())[:-1],
        )

    counts = []
    for prefix, extension_items, is_exhaustive in zip(
        encode_items(prefixes), encode_items(extensions), exhaustive_flags.to_pylist()
    ):
        intersections = np.bitwise_and.reduce(bitmaps[prefix], keepdims=True)
        if is_exhaustive:
            for item in extension_items:
                intersections = np.vstack(
                    [intersections, intersections & bitmaps[item]]
                )
            intersections[0] = 0
        else:
            intersections = intersections & bitmaps[extension_items]
        counts.append(np.bitwise_count(intersections).sum(axis=1, dtype=np.int64))
    return counts
