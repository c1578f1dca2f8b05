"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word n-grams.

Identical shingle sets are deduplicated first. An LSH forest generates candidate pairs, which are verified by exact
similarity. Pairs are never materialised as rows: sets are compared in tiles of bounded size, and each tile emits only
link counts and connectivity per set. Shingles and sets are identified by 64-bit hashes.

The forest groups sets into buckets (``anchor``), and a set's largest bucket is its ``home``. Text is shuffled only to
the home bucket. After that, each set is delta-encoded against the *centre* of its home bucket. Jaccard distance obeys
the triangle inequality, so sets within half the maximum distance of the centre (the *core*) are all linked without
pairwise comparison. Other pairs with the same home bucket are verified there, and pairs with different home buckets
are verified in the shared bucket with the lowest id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    hash_texts,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_batches,
)
from aislewise.llm.documents import document_id, document_text, with_row_key, row_key
from aislewise.llm.lsh_forest import LshForest
from aislewise.llm.words import TokenizedTexts, window_hashes
from aislewise.operators.components import connected_components, map_to_components
from aislewise.operators.joins import Lookup, lookup_join, salted_join
from aislewise.operators.spatial.arrays import union_sets
from aislewise.sources.storage import ScratchSpace, snapshot

# Approximate limits on the sets and shingles per block. Each tile compares two blocks.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
MATRIX_CELLS = 8_000_000
# Approximate sample size for a home bucket's centre. Any centre gives correct links; a good one prunes more pairs.
VOTERS = 11

_TILE = ("anchor", "low", "high")


def cluster_near_duplicates(
    docs: DataFrame, ngram: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, n_links)`` for every input row.

    Two documents are linked if their sets of lowercased ``ngram``-word shingles have a Jaccard similarity of at least
    ``forest.threshold``. Each cluster is a connected component, and its ``class_id`` is its minimum document id.

    A text with fewer than ``ngram`` words forms a single shingle. A null or blank text links only to duplicates of its
    own row. Duplicate rows are linked to each other. Rows with null or duplicate ids are clustered normally, and a
    cluster with only null ids has a null ``class_id``. Empty input returns no rows. Long texts are not truncated, and
    extra columns are ignored regardless of name.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clustered_df = _assign_clusters(docs, ngram, forest, scratch)
        return snapshot(
            clustered_df.select(
                "doc_id", F.col("leader.doc_id").alias("class_id"), "n_links"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, forest: LshForest = LshForest()
) -> DataFrame:
    """Keep the row with the lowest id in each ``cluster_near_duplicates`` cluster, preserving all input columns.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        clustered_df = _assign_clusters(docs, ngram, forest, scratch).filter(
            "n_links > 0"
        )
        key_counts = clustered_df.groupBy(
            "row_key", F.expr("row_key = leader.row_key").alias("leads")
        ).count()
        duplicate_keys = snapshot(key_counts.filter("not leads or count > 1"))
    keyed_df = with_row_key(docs)
    deduplicated_df = lookup_join(
        keyed_df, duplicate_keys.select("row_key"), "row_key", "left_anti"
    )
    duplicate_leader_keys = duplicate_keys.filter("leads").select("row_key")
    if not duplicate_leader_keys.isEmpty():
        deduplicated_df = deduplicated_df.union(
            lookup_join(
                keyed_df, duplicate_leader_keys, "row_key", "left_semi"
            ).dropDuplicates(["row_key"])
        )
    return deduplicated_df.select("row.*")


def _assign_clusters(
    docs: DataFrame, ngram: int, forest: LshForest, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(doc_id, row_key, leader, n_links)`` for each row, where ``leader`` is its cluster representative."""
    texts = docs.select(document_id(), row_key(), document_text())
    schema = (
        "doc_id bigint, row_key bigint, set_id bigint, size int, labels array<bigint>"
    )
    sketches = scratch.snapshot(
        texts.mapInArrow(partial(_compute_sketches, ngram, forest), schema)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")
    sets = scratch.snapshot(
        sketches.groupBy("set_id", "size").agg(
            F.min(sort_key).alias("leader"),
            F.count("*").alias("copies"),
            F.first("labels").alias("labels"),
        )
    )
    candidates = _find_candidates(sets, forest, scratch)
    deltas = scratch.snapshot(
        _diff_against_centres(
            _assign_home_blocks(texts, candidates, scratch), ngram, forest.threshold
        )
    )
    members = scratch.snapshot(
        deltas.drop("home").join(candidates.drop("row_key"), "set_id")
    )
    tiles = _build_tiles(
        members, deltas.filter("set_id is null").select("home", "difference"), scratch
    )
    links = scratch.snapshot(
        _verified(tiles, forest.threshold).union(_links_within_cores(members, scratch))
    )

    components = connected_components(links.selectExpr("set_id as a", "root as b"))
    link_counts = links.groupBy("set_id").agg(F.sum("partners").alias("partners"))
    linked_sets = (
        sets.join(link_counts, "set_id", "left")
        .selectExpr(
            "set_id",
            "set_id as component",
            "leader",
            "copies - 1 + coalesce(partners, 0) as n_links",
        )
        .filter("n_links > 0")
    )
    linked_sets = scratch.snapshot(
        map_to_components(linked_sets, "component", components)
    )
    leaders = linked_sets.groupBy("component").agg(F.min("leader").alias("leader"))
    clusters = lookup_join(linked_sets.drop("leader"), leaders, "component").drop(
        "component"
    )
    return lookup_join(
        sketches.select("doc_id", "row_key", "set_id"), clusters, "set_id", "left"
    ).select(
        "doc_id",
        "row_key",
        F.coalesce("leader", sort_key).alias("leader"),
        F.zeroifnull("n_links").alias("n_links"),
    )


def _shingle_sets(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, ngram), 0)
    hashes = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], padded_lengths - words.counts), 0
    )
    counts = np.maximum(padded_lengths - ngram + 1, 0)
    shingles = window_hashes(hashes, ngram)[
        concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _compute_sketches(
    ngram: int, forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, offsets = _shingle_sets(batch["text"], ngram)
        sizes = np.diff(offsets)
        set_ids = np.where(
            sizes > 0,
            hash_texts(to_binary_array(shingles, offsets)).view(np.int64),
            batch["row_key"],
        )
        labels = to_list_array(
            forest.labels(shingles, np.unique(offsets)).ravel(),
            lengths_to_offsets(sizes > 0) * forest.trees,
        )
        columns = {"set_id": set_ids, "size": sizes.astype(np.int32), "labels": labels}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "row_key": batch["row_key"], **columns}
        )


def _find_candidates(
    sets: DataFrame, forest: LshForest, scratch: ScratchSpace
) -> DataFrame:
    """Return the sets that share an LSH bucket with another set, each with its distinct ``anchors`` and ``home``."""
    memberships = scratch.snapshot(
        forest.shared_nodes(sets, scratch.snapshot)
        .select("set_id", "anchor")
        .distinct()
    )
    bucket_sizes = Lookup.stored(
        memberships.groupBy("anchor").agg(F.count("*").alias("visitors")),
        scratch.snapshot,
    )
    buckets_per_set = (
        bucket_sizes.join(memberships, "anchor")
        .groupBy("set_id")
        .agg(
            F.collect_list("anchor").alias("anchors"),
            F.expr("max(struct(visitors, anchor)).anchor as home"),
        )
    )
    return scratch.snapshot(
        buckets_per_set.join(
            sets.select("set_id", "leader.row_key", "size", "copies"), "set_id"
        )
    )


def _block_count() -> Column:
    """Return an aggregate expression for the fractional number of blocks that a group of sets needs."""
    return F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)


def _assign_home_blocks(
    texts: DataFrame, candidates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign one text per candidate set to a ``block`` of its home bucket.

    Sampled sets (``votes``) are replicated to every block so that all blocks compute the same centre.
    """
    home_sizes = candidates.groupBy("home").agg(
        F.count("*").alias("sets"), F.ceil(_block_count()).alias("blocks")
    )
    candidate_texts = lookup_join(
        texts.select("row_key", "text"),
        candidates.select("row_key", "set_id", "home"),
        "row_key",
    )
    return (
        Lookup.stored(home_sizes, scratch.snapshot)
        .join(candidate_texts.dropDuplicates(["set_id"]), "home")
        .selectExpr(
            "*",
            f"pmod(xxhash64(set_id), sets) < {VOTERS} as votes",
            "pmod(set_id, blocks) as own",
        )
        .selectExpr(
            "*", "explode(if(votes, sequence(0, blocks - 1), array(own))) as block"
        )
        .selectExpr(
            "home", "block", "set_id", "text", "votes", "block = own as resides"
        )
    )


def _diff_against_centres(
    home_blocks: DataFrame, ngram: int, threshold: float
) -> DataFrame:
    """Encode each set as its symmetric difference from the centre of its home bucket.

    Returns ``(set_id, home, in_core, difference)``. The centre contains the shingles found in a majority of the
    sampled sets. It is emitted once, as the ``difference`` of a row with a null ``set_id``.
    """

    def encode_block(block: pa.Table) -> pa.Table:
        shingles, offsets = _shingle_sets(block["text"].combine_chunks(), ngram)
        sizes = np.diff(offsets)
        is_sampled = block["votes"].to_numpy()
        sampled_shingles, counts = np.unique(
            shingles[np.repeat(is_sampled, sizes)], return_counts=True
        )
        centre = sampled_shingles[2 * counts > is_sampled.sum()]
        deltas, delta_offsets = _symmetric_difference(shingles, offsets, repeat(centre))
        in_core = (
            _jaccard(sizes + len(centre), np.diff(delta_offsets)) > (1 + threshold) / 2
        )
        columns = {
            "in_core": in_core,
            "difference": to_binary_array(deltas, delta_offsets),
        }
        set_rows = pa.table(
            {"set_id": block["set_id"], "home": block["home"], **columns}
        ).filter(block["resides"])
        centre_rows = [
            {"home": block["home"][0].as_py(), "difference": centre.tobytes()}
        ] * (block["block"][0].as_py() == 0)
        return pa.concat_tables(
            [set_rows, pa.Table.from_pylist(centre_rows, set_rows.schema)]
        )

    schema = "set_id bigint, home bigint, in_core boolean, difference binary"
    return home_blocks.groupBy("home", "block").applyInArrow(encode_block, schema)


def _links_within_cores(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(set_id, partners, root)``, linking each core set to the documents of all other sets in its core."""
    core_members = members.filter("in_core").select("set_id", "home", "copies")
    cores = core_members.groupBy("home").agg(
        F.sum("copies").alias("total"), F.min("set_id").alias("root")
    )
    linked_sets = (
        Lookup.stored(cores, scratch.snapshot)
        .join(core_members, "home")
        .filter("total > copies")
    )
    return linked_sets.selectExpr("set_id", "total - copies", "root")


def _build_tiles(
    members: DataFrame, centres: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign sets to blocks and ``(anchor, low, high)`` tiles, adding centres to tiles with multiple home buckets.

    Each bucket is split into blocks, and each pair of blocks forms a tile, which spreads a skewed bucket across many
    tasks. A ``party`` is a group of sets that need no comparison with each other in this bucket: either its core, or
    sets that share a different home bucket. A bucket with only one such group produces no tiles. The largest group
    that exceeds one block is assigned the last blocks, which are never paired with each other.
    """
    memberships = members.withColumn("anchor", F.explode("anchors")).withColumn(
        "party", F.expr("if(in_core or home != anchor, home, null)")
    )
    group_loads = memberships.groupBy("anchor", "party").agg(
        _block_count().alias("load")
    )
    layouts = (
        group_loads.groupBy("anchor")
        .agg(
            F.sum("load").alias("load"),
            F.expr(
                "max(struct(load, party)) filter (where load > 1 and party is not null) as main"
            ),
            F.expr("count(*) > 1 or count(party) = 0 as has_pairs"),
        )
        .filter("has_pairs")
        .selectExpr(
            "anchor",
            "main.party as main_party",
            "zeroifnull(ceil(main.load)) as party_blocks",
            "ceil(load - zeroifnull(main.load)) as loose_blocks",
        )
    )
    block_expr = "if(party = main_party, loose_blocks + pmod(set_id, party_blocks), pmod(set_id, loose_blocks))"
    tiles = (
        Lookup.stored(layouts, scratch.snapshot)
        .join(memberships, "anchor")
        .selectExpr(
            "*",
            f"{block_expr} as block",
            "filter(anchors, other -> other < anchor) as earlier",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, loose_blocks + if(party = main_party, 0, party_blocks) - 1)) as other",
        )
        .selectExpr("*", "least(block, other) as low", "greatest(block, other) as high")
        .select(
            *_TILE,
            "block",
            "set_id",
            "home",
            "in_core",
            "size",
            "copies",
            "earlier",
            "difference",
        )
    )
    multi_home_tiles = (
        tiles.groupBy(*_TILE)
        .agg(F.collect_set("home").alias("homes"))
        .filter("size(homes) > 1")
    )
    centre_keys = scratch.snapshot(
        multi_home_tiles.select(*_TILE, F.explode("homes").alias("home"))
    )
    return tiles.unionByName(
        salted_join(centre_keys, centres, ["home"]), allowMissingColumns=True
    )


def _verified(tiles: DataFrame, threshold: float) -> DataFrame:
    """Verify candidate pairs and return ``(set_id, partners, root)`` per tile for each set with non-core links."""

    def verify_tile(rows: pa.Table) -> pa.Table:
        tile = rows.filter(rows["set_id"].is_valid())
        centres = rows.filter(rows["set_id"].is_null())
        set_ids, copies, block = (
            tile[name].to_numpy() for name in ("set_id", "copies", "block")
        )
        anchor, low, high = (rows[name][0].as_py() for name in _TILE)
        left = np.flatnonzero(block == low)
        right = np.flatnonzero(block == high)
        pair_mask = _filter_owned_pairs(tile, anchor, left, right)
        pair_mask = np.triu(pair_mask, 1) if low == high else pair_mask
        if pair_mask.any():
            pair_mask &= _compute_similarities(tile, centres, left, right) >= threshold
        src, dst = (
            side[indices] for side, indices in zip((left, right), np.nonzero(pair_mask))
        )
        link_counts = np.zeros(len(tile), np.int64)
        root = np.arange(len(tile))
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        union_sets(root, src, dst)
        return pa.table(
            {"set_id": set_ids, "partners": link_counts, "root": set_ids[root]}
        ).filter(link_counts > 0)

    return tiles.groupBy(*_TILE).applyInArrow(
        verify_tile, "set_id bigint, partners bigint, root bigint"
    )


def _filter_owned_pairs(
    tile: pa.Table, anchor: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs assigned to this bucket, so that each pair is verified only once."""
    homes = tile["home"].to_numpy()
    in_core = tile["in_core"].to_numpy()
    earlier_buckets = tile["earlier"].combine_chunks()
    shares_earlier_bucket = (
        _intersection_sizes(
            earlier_buckets.flatten().to_numpy(),
            earlier_buckets.value_lengths().to_numpy(),
            left,
            right,
        )
        > 0
    )
    is_non_core_home_pair = (homes[left, None] == anchor) & ~(
        in_core[left, None] & in_core[None, right]
    )
    return np.where(
        homes[left, None] == homes[None, right],
        is_non_core_home_pair,
        ~shares_earlier_bucket,
    )


def _compute_similarities(
    tile: pa.Table, centres: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities.

    Deltas against the same centre can be compared directly, since they preserve the sets' symmetric difference.
    """
    shingles, offsets = from_binary_array(tile["difference"], np.uint64)
    if len(centres):
        centre_shingles, centre_offsets = from_binary_array(
            centres["difference"], np.uint64
        )
        centres_by_home = dict(
            zip(
                centres["home"].to_pylist(),
                np.split(centre_shingles, centre_offsets[1:-1]),
            )
        )
        # A home bucket with no sampled sets has an empty centre, whose row may be missing.
        row_centres = (
            centres_by_home.get(home, centre_shingles[:0])
            for home in tile["home"].to_pylist()
        )
        shingles, offsets = _symmetric_difference(shingles, offsets, row_centres)
    sizes = tile["size"].to_numpy().astype(np.int64)
    lengths = np.diff(offsets)
    diff_sizes = np.add.outer(lengths[left], lengths[right]) - 2 * _intersection_sizes(
        shingles, lengths, left, right
    )
    return _jaccard(np.add.outer(sizes[left], sizes[right]), diff_sizes)


def _jaccard(together: np.ndarray, diff_sizes: np.ndarray) -> np.ndarray:
    """Compute Jaccard similarity from the summed set sizes (``together``) and the symmetric difference sizes."""
    return (together - diff_sizes) / (together + diff_sizes)


def _symmetric_difference(
    shingles: np.ndarray, offsets: np.ndarray, centres: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's symmetric difference with its centre. Applying this twice restores the original set."""
    sets = np.split(shingles, offsets[1:-1])
    differences = [
        np.setxor1d(shingle_set, centre, assume_unique=True)
        for shingle_set, centre in zip(sets, centres)
    ]
    return np.concatenate(differences), lengths_to_offsets(list(map(len, differences)))


def _intersection_sizes(
    elements: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices restricted to repeated elements."""
    codes = pa.array(elements).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(codes) > 1
    rows = owners(lengths)[is_repeated[codes]]
    columns = (np.cumsum(is_repeated) - 1)[codes[is_repeated[codes]]]
    shared_counts = np.zeros((len(left), len(right)))
    chunk_width = MATRIX_CELLS // len(lengths)
    for start in range(0, is_repeated.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(lengths), min(chunk_width, is_repeated.sum() - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        shared_counts += incidence[left] @ incidence[right].T
    return shared_counts
