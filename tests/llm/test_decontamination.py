import random
from itertools import product

import numpy as np
import pytest

from aislewise.llm import decontamination, jobs
from aislewise.llm.arrays import code_points
from aislewise.llm.decontamination import (
    MatchConfig,
    PassageIndex,
    detect_contamination,
    drop_contaminated,
)
from aislewise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    ids_of,
    generate_text,
    rows_match,
)

ITEM = generate_text("item", 40, "bb")[:100]
LONG_ITEM = generate_text("long item", 200, "bb")


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


def substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (passage_char != text_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def substitute_chars(text: str, count: int) -> str:
    return "".join(
        "#" if pos % 9 == 4 and pos // 9 < count else char
        for pos, char in enumerate(text)
    )


@pytest.mark.parametrize("seed", range(40))
def test_filter_keeps_all_alignments_within_edit_budget(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 50)
    rng = random.Random(seed)
    config = MatchConfig(q=4, error_rate=0.15, passage_chars=60, min_chars=8)
    passages = ["".join(rng.choices("abcé😀", k=rng.randint(8, 60))) for _ in range(6)]
    text = ""
    for passage in passages:
        for _ in range(rng.randint(0, config.edit_budget(len(passage)) + 3)):
            pos = rng.randrange(len(passage))
            passage = (
                passage[:pos]
                + rng.choice(["", "z", "z" + passage[pos]])
                + passage[pos + 1 :]
            )
        text += passage + "".join(rng.choices("abc", k=rng.choice([0, 30])))
    indices, _, edits = PassageIndex(passages, config).matches(code_points(text))
    distances = {
        index: substring_edit_distance(passage, text)
        for index, passage in enumerate(passages)
    }
    expected = {
        index: cost
        for index, cost in distances.items()
        if cost <= config.edit_budget(len(passages[index]))
    }
    assert {
        index: edits[indices == index].min() for index in np.unique(indices)
    } == expected


@pytest.mark.parametrize("seed", range(40))
def test_finds_best_window_at_any_offset(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "HITS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 30)
    rng = random.Random(seed)
    config = MatchConfig(
        q=4, error_rate=0.15, passage_chars=28, min_chars=8, excerpt_chars=19
    )
    items, text = [
        "".join(rng.choices("abcé😀", k=rng.randint(30, 60))) for _ in range(3)
    ], ""
    for item in items:
        excerpt = item[rng.randrange(len(item) - 20) :][: rng.randint(15, 35)]
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(excerpt))
            excerpt = (
                excerpt[:pos]
                + rng.choice(["", "z", "z" + excerpt[pos]])
                + excerpt[pos + 1 :]
            )
        text += excerpt + "".join(rng.choices("abc", k=rng.choice([0, 10])))
    expected = {}
    for index, item in enumerate(items):
        for chars in (config.excerpt_chars, config.passage_chars):
            cost = min(
                substring_edit_distance(item[start : start + chars], text)
                for start in range(len(item) - chars + 1)
            )
            if cost <= config.edit_budget(chars):
                expected[index] = min(cost, expected.get(index, cost))
    indices, _, edits = PassageIndex(items, config).matches(code_points(text))
    assert {
        index: edits[indices == index].min() for index in np.unique(indices)
    } == expected


@pytest.mark.parametrize("chars, edits", [(78, 0), (128, 0), (150, 0), (78, 7)])
def test_detects_excerpt_at_every_offset(spark, chars, edits):
    # The excerpts and their edits are synthetic test data.
    excerpts = [
        substitute_chars(LONG_ITEM[start : start + chars], edits)
        for start in range(len(LONG_ITEM) - chars + 1)
    ]
    docs = documents(
        spark,
        [
            (i, f"{generate_text(i, 5)} {excerpt} {generate_text(chars, 5)}")
            for i, excerpt in enumerate(excerpts)
        ],
    )
    benchmark_df = make_benchmark_df(spark, [(1, ITEM), (2, LONG_ITEM)])
    report = detect_contamination(docs, benchmark_df).collect()
    assert len(report) == len(excerpts)
    assert [
        row.doc_id for row in report if row.item_ids != [2] or row.edits > edits
    ] == []
    assert ids_of(drop_contaminated(docs, benchmark_df)) == []


def test_flags_exact_edited_and_partial_matches_but_not_clean_rows(
    spark, folder_of, monkeypatch
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 700)
    items = [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (3, None), (4, ""), (5, " \n")]
    items += [(None, "an item that has no id at all")]
    leaks = {
        1: (f"{generate_text(1, 5000)} {ITEM}", [1], 0),
        2: (ITEM.upper().replace(" ", " \n "), [1], 0),
        3: (
            f"{generate_text(3, 9)} {substitute_chars(ITEM, 10)} {generate_text(4, 9)}",
            [1],
            10,
        ),
        4: (f"{LONG_ITEM[400:620]} {ITEM}", [1, 2], 0),
        5: ("Here is an item that has no id at all.", [None], 0),
    }
    clean_rows = [
        (6, substitute_chars(ITEM, 11)),
        (7, ITEM[:50]),
        (8, ITEM[50:]),
        (9, generate_text(9, 3000, "bb")),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(
        spark,
        [(doc_id, leak[0]) for doc_id, leak in leaks.items()] + clean_rows,
        partitions=1,
    )
    report_df = jobs.benchmark_leaks(
        spark, folder_of(documents=docs, benchmark=make_benchmark_df(spark, items))
    )
    expected = [
        (doc_id, True, len(ids), ids, edits)
        for doc_id, (_, ids, edits) in leaks.items()
    ]
    assert rows_match(
        report_df, expected + [(doc_id, False, 0, [], None) for doc_id, _ in clean_rows]
    )


def test_short_items_require_exact_match_at_word_boundaries(spark):
    items = [
        (1, "What is 17*23? 391"),
        (2, "中国的首都是哪里？北京"),
        (3, "cat"),
        (4, "CAT"),
    ]
    expected = {
        "What is 17*23? 391": [1],
        "😀 WHAT is\n17*23?  391.": [1],
        "What is 17*23? 3912": [],
        "Somewhat is 17*23? 391": [],
        "What is 17*24? 391": [],
        "请问中国的首都是哪里？北京是答案": [2],
        "(cat) concatenated": [3, 4],
        "cats écat": [],
    }
    report_df = detect_contamination(
        documents(spark, enumerate(expected), partitions=1),
        make_benchmark_df(spark, items),
    )
    assert rows_match(
        report_df.select("doc_id", "item_ids"), enumerate(expected.values())
    )


@pytest.mark.parametrize(
    "share_bytes, scans", [(decontamination.SHARE_BYTES, 1), (400, 3)]
)
def test_report_matches_brute_force_and_blocks_share_scans(
    spark, folder_of, monkeypatch, share_bytes, scans
):
    snapshot_calls = []
    original_snapshot = decontamination.snapshot
    monkeypatch.setattr(
        decontamination,
        "snapshot",
        lambda scan: snapshot_calls.append(scan) or original_snapshot(scan),
    )
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "SHARE_BYTES", share_bytes)
    rng, config = random.Random(0), MatchConfig()
    items = [
        generate_text(-length, 50, "bb")[:length].strip()
        for length in (21, 30, 55, 77, 79, 85, 95, 130)
    ]
    texts = [
        substitute_chars(item[rng.randrange(4) :], rng.randrange(len(item) // 7))
        for item in items * 2
    ]

    def build_expected_row(doc_id, text):
        costs = {}
        for (item_id, item), chars in product(
            enumerate(items), (config.excerpt_chars, config.passage_chars)
        ):
            for window in {
                item[start : start + chars]
                for start in range(max(len(item) - chars, 0) + 1)
            }:
                if (
                    cost := substring_edit_distance(window, text)
                ) <= config.edit_budget(len(window)):
                    costs[item_id] = min(cost, costs.get(item_id, cost))
        return (
            doc_id,
            bool(costs),
            len(costs),
            sorted(costs),
            min(costs.values(), default=None),
        )

    rows = [(doc_id, f"so,{text},and") for doc_id, text in enumerate(texts)]
    input_dir = folder_of(
        documents=documents(spark, rows),
        benchmark=make_benchmark_df(spark, enumerate(items)),
    )
    expected = [build_expected_row(*row) for row in rows]
    assert {row[1] for row in expected} == {True, False}
    assert (
        rows_match(jobs.benchmark_leaks(spark, input_dir), expected)
        and len(snapshot_calls) == scans
    )


def test_drops_contaminated_rows_by_text_not_by_id(spark):
    docs = documents(
        spark,
        [(1, ITEM), (1, ITEM), (1, "clean"), (None, ITEM), (None, "clean"), (2, None)],
    )
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, [(1, ITEM)]))
    assert clean_df.columns == docs.columns
    assert rows_match(
        clean_df.select("doc_id", "text"), [(1, "clean"), (None, "clean"), (2, None)]
    )


def test_empty_tables(spark):
    assert (
        detect_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    assert ids_of(
        drop_contaminated(documents(spark, [(1, ITEM)]), make_benchmark_df(spark, []))
    ) == [1]
