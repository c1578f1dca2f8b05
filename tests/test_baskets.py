"""Tests for basket parsing, frequent itemsets, association rules and offers."""

import math
import random
import string

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.functions.goods import format_goods
from aislewise.operators import baskets, itemsets, rules
from aislewise.operators.itemsets import BasketIndex
from aislewise.operators.offers import Recommender
from aislewise.plans import mining
from aislewise.sources.tables import create_small_df
from tests import brute_force
from tests.support import evaluate_expression, write_input_tables, collect_sorted_rows


def build_basket_index(spark, *groups) -> BasketIndex:
    """Build an index with one segment per group of baskets, where each basket is a string of one-letter items."""
    rows = [
        (segment, list(basket))
        for segment, group in enumerate(groups)
        for basket in group
    ]
    return BasketIndex.build(
        create_small_df(spark, rows, "segment int, items array<string>"), "segment"
    )


def parse_goods(spark, texts) -> list:
    df = create_small_df(spark, enumerate(texts), "place int, list_of_goods string")
    return [row.goods for row in sorted(baskets.with_goods(df).collect())]


def test_parses_well_formed_lists(spark):
    expected = {
        " [ ] ": [],
        "['a', 'b', 'a']": ["a", "b", "a"],
        """[ "it's" ,'a", "b','', '[x]']""": ["it's", 'a", "b', "", "[x]"],
        r"""['it\'s', "\"", 'back\\', 'a\tb']""": ["it's", '"', "back\\", r"a\tb"],
        "['line\nbreak', '\x00', 'Kale', 'kale ', '🥬']": [
            "line\nbreak",
            "\x00",
            "Kale",
            "kale ",
            "🥬",
        ],
        str(["x"] * 50_000): ["x"] * 50_000,
    }
    assert parse_goods(spark, expected) == list(expected.values())


def test_malformed_lists_parse_to_null_without_being_evaluated(spark):
    # Synthetic inputs: malformed lists, and code that an eval-based parser would execute.
    texts = [
        None,
        "",
        "['a'",
        "['a',]",
        "[a]",
        "[1]",
        "[null]",
        "('a',)",
        "['a']\n",
        "[['a']]",
        "['a'] * 9",
        "exit()",
    ]
    texts += ["['a', 1]", "['a', null]", "['a',\t'b']", "['a\"]", "['a'] ['b']"]
    assert parse_goods(spark, texts) == [None] * len(texts)


@settings(deadline=None, max_examples=8, database=None)
@given(st.lists(st.lists(st.text("a'\"\\, []\n") | st.text(), max_size=4), min_size=20))
def test_format_and_parse_goods_round_trip(spark, item_lists):
    assert (
        parse_goods(
            spark, evaluate_expression(spark, format_goods, item_lists, "array<string>")
        )
        == item_lists
    )


def test_counts_items_and_characters(spark):
    df = create_small_df(spark, [("['a', 'b', 'a']",)], "list_of_goods string")
    (row,) = baskets.with_item_counts(
        baskets.filter_valid_baskets(baskets.with_text_sizes(df))
    ).collect()
    assert (
        row.items_count,
        row.distinct_items_count,
        row.characters,
        row.lone_characters,
    ) == (3, 2, 15, 3)


@pytest.mark.parametrize(
    "tight",
    [False, True],
    ids=["looking ahead", "in small pages that are not broadcast"],
)
def test_frequent_itemsets_match_brute_force_per_segment(
    spark, request, monkeypatch, tight
):
    if tight:
        request.getfixturevalue("no_broadcasts")
        for name, value in (
            ("MAX_WHOLE_ENDINGS", 3),
            ("FAMILIES_PER_PAGE", 20),
            ("MAX_COUNTERS", 50),
        ):
            monkeypatch.setattr(itemsets, name, value)
    rng = random.Random(0)
    groups = [
        [rng.sample("abcdefghijkl", rng.randrange(12)) for _ in range(size)]
        for size in (200, 30)
    ]
    expected = {
        (segment, itemset): count
        for segment, group in enumerate(groups)
        for itemset, count in brute_force.itemset_counts(group).items()
        if 10 * count >= len(group)
    }
    index = build_basket_index(spark, *groups)
    actual = index.frequent_itemsets(0.1).collect()
    assert {
        (row.segment, tuple(row.itemset)): row.baskets for row in actual
    } == expected
    limited_df = index.frequent_itemsets(0.1, max_length=2, min_baskets=50)
    assert limited_df.count() == sum(
        segment == 0 and len(itemset) <= 2 for segment, itemset in expected
    )


def test_min_support_is_compared_as_exact_fraction(spark):
    itemsets_df = build_basket_index(
        spark, ["a"] * 7 + ["b"] * 6 + [""] * 87
    ).frequent_itemsets(0.07)
    assert collect_sorted_rows(itemsets_df) == [(0, ["a"], 7, 100)]


def test_counts_candidate_itemsets_in_batches(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "FAMILIES_PER_PAGE", 1)
    index = build_basket_index(spark, ["abc", "ab", "c"], ["bc"])
    candidates_df = create_small_df(
        spark,
        [(list(items),) for items in ("ab", "ab", "bc", "c", "cz")],
        "itemset array<string>",
    )
    actual = {
        (row.segment, "".join(row.itemset)): row.baskets
        for row in index.count(candidates_df).collect()
    }
    assert actual == {
        (0, "ab"): 2,
        (0, "bc"): 1,
        (0, "c"): 2,
        (1, "bc"): 1,
        (1, "c"): 1,
    }


def test_rules_include_multi_item_consequents_and_all_metrics(spark):
    mined_rules = rules.mine_rules(
        build_basket_index(spark, ["abc", "abc", "ab", "c", ""]), 0.4, "confidence", 0
    ).collect()
    actual = {
        ("".join(rule.antecedents), "".join(rule.consequents)): rule
        for rule in mined_rules
    }
    assert len(actual) == 12
    assert actual["a", "b"][3:] == pytest.approx(
        (0.6, 0.6, 0.6, 1, 5 / 3, 0.24, math.inf, 1, 1, 1, 1)
    )
    assert actual["c", "ab"][3:] == pytest.approx(
        (0.6, 0.6, 0.4, 2 / 3, 10 / 9, 0.04, 1.2, 0.25, 0.5, 1 / 6, 2 / 3)
    )


@pytest.mark.parametrize(
    "measure, threshold", [("conviction", 1.2), ("leverage", 0.16), ("kulczynski", 0.8)]
)
def test_filters_rules_by_any_metric(spark, measure, threshold):
    itemsets_df = build_basket_index(
        spark, ["abc", "abc", "ab", "c", ""]
    ).frequent_itemsets(0.4)
    all_rules = rules.derive_rules(itemsets_df, "support", 0).collect()
    filtered_rules = rules.derive_rules(itemsets_df, measure, threshold).collect()
    assert sorted(filtered_rules) == sorted(
        rule for rule in all_rules if rule[measure] >= threshold - 1e-12
    )


@pytest.mark.parametrize("measure", rules.RULE_METRICS)
def test_levelwise_consequent_expansion_finds_all_rules(spark, monkeypatch, measure):
    rng = random.Random(0)
    transactions = [rng.sample("abcde", rng.choice([0, 1, 2, 4, 5])) for _ in range(64)]
    itemset_rows = [
        (list(itemset), count, 64)
        for itemset, count in brute_force.itemset_counts(transactions).items()
    ]
    itemsets_df = create_small_df(
        spark, itemset_rows, "itemset array<string>, baskets bigint, total bigint"
    )
    all_rules = rules.derive_rules(itemsets_df, "support", 0).collect()
    threshold = sorted(rule[measure] for rule in all_rules)[len(all_rules) * 2 // 3]
    monkeypatch.setattr(rules, "WHOLE_ENDINGS", 2)
    filtered_rules = rules.derive_rules(itemsets_df, measure, threshold).collect()
    assert len(all_rules) == 3**5 - 2**6 + 1
    assert sorted(filtered_rules) == sorted(
        rule for rule in all_rules if rule[measure] >= threshold - 1e-12
    )


def test_prunes_candidate_rules_for_large_itemset(spark, monkeypatch):
    """Use synthetic counts where each of 16 items halves the support, except three that appear in every basket."""
    items_expr = f"filter(split('{string.ascii_lowercase[:16]}', ''), (item, place) -> bit_get(id, place) = 1)"
    itemsets_df = spark.range(1, 2**16).selectExpr(
        f"{items_expr} as itemset",
        "shiftright(65536L, bit_count(id div 8)) as baskets",
        "65536L as total",
    )
    candidate_dfs = []
    original_counted_splits = rules._counted_splits
    monkeypatch.setattr(
        rules,
        "_counted_splits",
        lambda *args: candidate_dfs.append(original_counted_splits(*args))
        or candidate_dfs[-1],
    )
    actual = (
        rules.derive_rules(itemsets_df, "confidence", 0.6)
        .groupBy("consequents")
        .count()
        .collect()
    )
    expected = {
        "".join(itemset): 2 ** (16 - len(itemset)) - 1
        for itemset in brute_force.itemset_counts(["abc"])
    }
    assert {"".join(consequents): count for consequents, count in actual} == expected
    assert sum(df.count() for df in candidate_dfs) < 3**16 / 25


def test_rejects_unknown_metric_before_reading_data(spark):
    with pytest.raises(ValueError, match="Unknown measure 'lfit'"):
        mining.rules_by_lift(spark, "/nowhere", measure="lfit")


def test_offers_exclude_owned_items_and_rank_by_highest_lift(spark):
    rule_rows = [
        (1, ["a"], ["b", "c"], 2.0),
        (1, ["a", "b"], ["d"], 3.0),
        (1, ["b"], ["c"], 3.0),
        (2, ["a"], ["z"], 9.0),
    ]
    schema = (
        "segment int, antecedents array<string>, consequents array<string>, lift double"
    )
    recommender = Recommender.from_rules(
        create_small_df(spark, rule_rows, schema), "segment"
    )
    customer_rows = [(1, 1, ["a"]), (2, 1, ["b", "a"]), (3, 1, []), (4, 3, ["a"])]
    offers = recommender.offers(
        create_small_df(
            spark, customer_rows, "who int, segment int, items array<string>"
        ),
        ["who"],
        2,
    )
    actual = collect_sorted_rows(offers.select("who", "position", "item", "lift"))
    assert actual == [(1, 1, "b", 2), (1, 2, "c", 2), (2, 1, "c", 3), (2, 2, "d", 3)]


def test_support_counts_every_basket_in_large_history(spark, tmp_path):
    # Of 800,000 valid baskets, exactly 1% contain b; c appears in one basket fewer than b.
    goods_expr = """case when id % 3 > 0 then 'junk' when id % 100 = 0 then "['a', 'b']"
                    when id % 100 = 3 and id > 3 then "['c']" else "['a']" end"""
    history = spark.range(2_400_000).selectExpr(
        "id as invoice_id", f"{goods_expr} as list_of_goods", "1L as customer_id"
    )
    history.write.parquet(str(tmp_path / "customer_basket.parquet"))
    rows = mining.approx_frequent_itemsets(spark, str(tmp_path)).collect()
    assert {"".join(row.itemset): row.support for row in rows} == {
        "a": 792_001 / 800_000,
        "b": 0.01,
        "ab": 0.01,
    }


def test_max_length_bounds_itemset_search_for_large_basket(spark):
    index = build_basket_index(spark, [[f"item {number}" for number in range(200)]])
    assert (
        index.frequent_itemsets(0.2, max_length=3).count() == 200 + 19_900 + 1_313_400
    )


def test_rows_with_null_items_or_segment_are_counted_separately(spark):
    rows = [(1, ["a"]), (1, []), (1, None), (None, None), (None, ["a"])]
    index = BasketIndex.build(
        create_small_df(spark, rows, "segment int, items array<string>"), "segment"
    )
    assert (index.totals, index.left_out) == ({1: 2}, {"malformed": 2, "unlabelled": 1})
    assert collect_sorted_rows(index.frequent_itemsets(0.5)) == [(1, ["a"], 1, 2)]
    assert build_basket_index(spark).frequent_itemsets(0.5).isEmpty()


def test_writes_wide_one_hot_matrix_in_column_bands(spark, tmp_path):
    history = [
        (1, str([f"{number:05}" for number in range(10_001)]), 7),
        (None, "['10000']", 7),
    ]
    data_dir = write_input_tables(
        tmp_path, customer_basket=history, customer_segments=[(7, 3)]
    )
    one_hot_df = mining.basket_one_hot(
        spark, data_dir, output_dir=str(tmp_path / "out")
    )
    assert collect_sorted_rows(one_hot_df) == [
        (3, 1, 7, 10_001, list(range(10_001))),
        (3, None, 7, 10_001, [10_000]),
    ]
    bands = [
        pd.read_parquet(tmp_path / f"out/matrix/band-{band}").set_index("basket_no")
        for band in range(11)
    ]
    assert sorted(pd.concat(bands, axis=1).select_dtypes(bool).sum(axis=1)) == [
        1,
        10_001,
    ]


def make_baskets_with_duplicates(spark):
    """Build baskets with duplicates, null IDs, an invoice shared by two customers, and overlapping invoice and customer IDs."""
    rows = [(1, 1, "['a', 'a', 'b']")] * 2 + [
        (1, 2, "['b', 'c']"),
        (2, 1, "['a']"),
        (None, 3, "['a']"),
    ]
    rows += [
        (3, None, "['c']"),
        (None, None, "['d']"),
        (4, 2, "[broken"),
        (5, 4, "[]"),
        (6, 5, None),
    ]
    return create_small_df(
        spark, rows, "invoice_id bigint, customer_id bigint, list_of_goods string"
    ).repartition(3)


def force_hot_keys(monkeypatch, remainders: str) -> None:
    """Treat a key as hot if its hash modulo 2 is in ``remainders``."""
    monkeypatch.setattr(
        baskets,
        "is_frequent",
        lambda _, key_hash, __: F.expr(f"pmod({key_hash}, 2) in {remainders}"),
    )


@pytest.mark.parametrize("remainders", ["(2)", "(0)", "(1)", "(0, 1)"])
def test_item_summary_shuffles_whole_baskets_regardless_of_hot_keys(
    spark, monkeypatch, capsys, remainders
):
    force_hot_keys(monkeypatch, remainders)
    summary = baskets.summarise_items(
        baskets.filter_valid_baskets(make_baskets_with_duplicates(spark))
    )
    summary.explain()
    assert "Expand" not in capsys.readouterr().out
    assert collect_sorted_rows(summary) == [
        ("a", 2, 2),
        ("b", 1, 2),
        ("c", 2, 1),
        ("d", 0, 0),
    ]


@pytest.mark.parametrize("remainders", ["(2)", "(0)", "(1)", "(0, 1)"])
def test_basket_stats_are_independent_of_hot_keys(spark, monkeypatch, remainders):
    force_hot_keys(monkeypatch, remainders)
    expected = [(1, 2, 2), (2, 2, 2), (3, None, None), (4, 1, 0), (5, 1, 0)]
    assert (
        collect_sorted_rows(baskets.basket_stats(make_baskets_with_duplicates(spark)))
        == expected
    )


@pytest.mark.parametrize("busy", ["false", "customer_id = 1"])
def test_distinct_purchase_facts_need_extra_shuffle_only_for_hot_keys(
    spark, monkeypatch, capsys, busy
):
    monkeypatch.setattr(baskets, "is_frequent", lambda *_: F.expr(busy))
    rows = [
        (1, "['a', 'a']", 1),
        (1, "['b']", 1),
        (None, "['c']", 1),
        (None, "[", 2),
        (2, None, 3),
        (3, "[]", None),
    ]
    facts = baskets.distinct_purchase_facts(
        create_small_df(
            spark, rows, "invoice_id long, list_of_goods string, customer_id long"
        )
    )
    expected = [
        (1, 1, None),
        (1, None, None),
        *[(1, None, item) for item in "abc"],
        (2, None, None),
        (3, 2, None),
    ]
    facts.explain()
    assert (capsys.readouterr().out.count("Exchange") == 1) == (busy == "false")
    assert sorted(map(tuple, facts.collect()), key=str) == sorted(expected, key=str)
