from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from aislewise.llm import jaccard_join, jobs
from aislewise.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from aislewise.llm.lsh_forest import LABEL_BYTES, LshForest
from aislewise.sources.storage import get_checkpoint_dir
from aislewise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    ids_of,
    generate_text,
    rows_match,
    split_words,
)


def brute_force(rows):
    word_lists = [split_words((text or "").lower()) for _, text in rows]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    link_counts = [0] * len(rows)
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if rows[a] == rows[b] or (
            overlap
            and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
        ):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], cluster_id, count)
        for row, cluster_id, count in zip(rows, cluster_ids, link_counts)
    ]


def make_near_duplicates():
    """Build groups with similarities above and below the threshold. A third of the rows share the same text."""
    rows = [
        (100 * group + i, replace_random_words(generate_text(group, 150), i, i % 6))
        for group in range(3)
        for i in range(30)
    ]
    return (
        rows
        + [(1000 + i, generate_text(0, 150).upper()) for i in range(50)]
        + [(2000 + i, generate_text(-i, i)) for i in range(20)]
    )


def test_clusters_and_link_counts_match_brute_force(spark, folder_of):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    assert rows_match(
        jobs.near_duplicate_classes(spark, folder_of(documents=documents(spark, rows))),
        brute_force(rows),
    )


def test_oversized_nodes_are_tiled_without_missing_or_duplicate_links(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard_join, "MATRIX_CELLS", 500)
    assert rows_match(
        cluster_near_duplicates(documents(spark, make_near_duplicates())),
        brute_force(make_near_duplicates()),
    )


@pytest.mark.parametrize("strays", [0, 8])
def test_dense_cluster_is_linked_without_all_pairs_tiling(spark, monkeypatch, strays):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    original_verified = jaccard_join._verified
    tile_row_counts = []

    def record_tile_row_count(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_verified(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", record_tile_row_count)
    rows = [
        (
            i,
            replace_random_words(
                generate_text("crowd", 200), i, 3 + i % 3 if i < strays else 1
            ),
        )
        for i in range(400)
    ]
    rows += [(1000 + doc_id, text) for doc_id, text in rows[:20]]
    assert rows_match(
        cluster_near_duplicates(documents(spark, rows)), brute_force(rows)
    )
    # A naive blockwise comparison would replicate each set to 40 tiles per anchor.
    assert tile_row_counts[0] < 20 * len(rows)


def test_loose_cluster_shuffles_small_deltas_and_cleans_up_intermediate_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 200)
    original_verified = jaccard_join._verified
    tile_stats = []

    def record_tile_stats(tiles_df, *args):
        tile_stats.extend(
            tiles_df.selectExpr("count(*)", "avg(length(difference)) / 8").first()
        )
        return original_verified(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", record_tile_stats)
    rows = [
        (i, replace_random_words(generate_text("crowd", 200), i, 2 + i % 2))
        for i in range(600)
    ]
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.glob("aislewise/*"))
    assert rows_match(
        cluster_near_duplicates(documents(spark, rows)), brute_force(rows)
    )
    # With 3 blocks, each set is replicated to 3 tiles. Replacing 3 words gives a difference of up to 30 shingles.
    assert tile_stats[0] < 4 * len(rows) and tile_stats[1] <= 30
    assert len(set(checkpoint_dir.glob("aislewise/*")) - existing_paths) == 1


@pytest.mark.parametrize("voters", [0, 11])
def test_cross_group_links_are_counted_once(spark, monkeypatch, voters):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 12)
    monkeypatch.setattr(jaccard_join, "VOTERS", voters)
    sliding_window_rows = [
        (i, " ".join(f"w{number}" for number in range(i, i + 100))) for i in range(200)
    ]
    assert rows_match(
        cluster_near_duplicates(documents(spark, sliding_window_rows)),
        brute_force(sliding_window_rows),
    )


def test_stop_depth_of_equal_size_sets_depends_on_neighbour_count(spark):
    forest, group_sizes = LshForest(), [1, 2, 10, 300]
    labels = (
        np.random.default_rng(0)
        .integers(-(2**63), 2**63, (len(group_sizes), forest.trees))
        .tolist()
    )
    rows = [
        (1000 * size + i, 90, group_labels)
        for size, group_labels in zip(group_sizes, labels)
        for i in range(size)
    ]
    nodes_df = forest.shared_nodes(
        create_small_df(spark, rows, "set_id bigint, size int, labels array<bigint>")
    )
    min_depths_df = (
        nodes_df.selectExpr("set_id div 1000 as size", "tree", "depth")
        .groupBy("size", "tree")
        .min("depth")
    )
    stop_depths = {
        size: forest.stop_depths(90, size - 1).tolist() for size in group_sizes[1:]
    }
    assert rows_match(
        min_depths_df,
        [
            (size, *tree_depth)
            for size, depths in stop_depths.items()
            for tree_depth in enumerate(depths)
        ],
    )
    assert sum(stop_depths[2]) > sum(stop_depths[10]) > sum(stop_depths[300])
    for size, depths in stop_depths.items():
        assert (size - 1) * np.prod(
            1 - forest.threshold ** np.array(depths)
        ) <= 1 - forest.recall


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    words = [f"w{number}" for number in range(14)]
    at_threshold = [
        (3, " ".join(words)),
        (2, " ".join(words[:12])),
        (4, " ".join(words[3:])),
    ]
    duplicates = [
        (7, "same short text"),
        (7, "same short text"),
        (8, "Same  short text"),
        (None, "same short text"),
    ]
    docs = documents(
        spark, [*at_threshold, *duplicates, (9, None), (10, None), (None, "alone")]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert ids_of(deduplicated_df) == [2, 4, 7, 9, 10, None]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("recall", [0.7, 0.95])
def test_pairs_at_threshold_collide_at_target_recall(recall):
    forest = LshForest(recall=recall, trees=6)
    num_pairs = 3000
    elements = np.random.default_rng(0).integers(0, 2**63, (num_pairs, 100), np.uint64)
    offsets = 90 * np.arange(num_pairs + 1)
    labels_a, labels_b = (
        forest.labels(part.ravel(), offsets)
        for part in (elements[:, 10:], elements[:, :90])
    )
    is_candidate = (
        (labels_a ^ labels_b) >> 8 * (LABEL_BYTES - forest.stop_depths(90)) == 0
    ).any(axis=1)
    assert recall - 0.02 <= is_candidate.mean() <= recall + 0.04


def test_small_sets_stop_at_greater_depth_and_unreachable_recall_raises():
    assert (
        LshForest().stop_depths(3).sum()
        > LshForest().stop_depths(6).sum()
        > LshForest().stop_depths(500).sum()
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(threshold=0.1, trees=4)
