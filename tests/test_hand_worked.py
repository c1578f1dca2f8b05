"""Check jobs against hand-computed results on synthetic shop data with ties, null IDs, duplicates and empty lists."""

from datetime import UTC, date, datetime, timedelta

import pytest

from aislewise.plans import cleaning, clustering, files, mining
from tests.support import assert_same_rows, write_input_tables

SPEND_COLUMN = "lifetime_spend_groceries"
NOON = datetime(2025, 9, 1, 12, tzinfo=UTC)
DAY = timedelta(days=1)
FIRST, SECOND = date(2025, 9, 1), date(2025, 9, 2)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


SHOP_TABLES = {
    "customer_info": make_records(
        f"row_no customer_id customer_name kids_home {SPEND_COLUMN} latitude longitude "
        "loyalty_card_number year_first_transaction",
        (3, 1, "Ana", 1, 99, 50, 50),
        (1, 1, "Bsc. Ana", 1, 0, 1, -0.001, 5, 2020),
        (2, 2, "Bsc. Rui", -1, 10, 1.01, -0.01),
        (4, None, None, float("nan")),
        (5, None, None, 2),
        (6, 3, "msc. Eva", 2, -100, 95, 0),
        (7, 4, None, None, 40, 0, 0),
    ),
    "customer_segments": [(1, 7), (2, 5), (3, 5), (9, 5)],
    "customer_basket": [
        *[(1, "['a', 'b', 'a']", 1)] * 2,
        (2, "['a']", 1),
        (3, "['a', 'c']", 2),
        (4, "[]", 3),
        (5, "junk", 2),
        (None, "['b']", 4),
        (6, "['A']", None),
        (7, "['c']", 8),
    ],
    "product_mapping": [
        ("a", "meat"),
        ("a", "fish"),
        ("b", "meat"),
        ("c", None),
        (None, "fish"),
    ],
    "basket_feed": [
        *[(10, "['a', 'b']", 1, NOON, NOON)] * 2,
        (11, "['a']", 2, NOON, NOON + DAY + timedelta(seconds=1)),
        (3, "['a', 'c']", 2, NOON + DAY, NOON + 2 * DAY),
        (12, "junk", 1, NOON, NOON),
        (13, "['d', 'd']", None, NOON, NOON),
        (14, "[]", 3, NOON, NOON),
    ],
    "customer_updates": make_records(
        f"update_id changed_at customer_id {SPEND_COLUMN} kids_home",
        (1, NOON + DAY, 1, 80),
        (2, NOON, 2, 0),
        (3, NOON, None, 0, -1),
        (4, NOON, 2, -200),
        (5, NOON, 1, 0),
        (6, NOON, 6, 20),
    ),
    "customer_csv": [
        *[
            (line_id, "a.csv", line)
            for line_id, line in enumerate(
                [",n,x,t", "0,1,1.5,NA", "1,-2,,a", "2,3", ""]
            )
        ],
        (9, "b.txt", "n"),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("shop"), **SHOP_TABLES)


def test_repair_resolves_all_violations(spark, shop):
    counts = cleaning.inconsistency_counts(spark, shop).collect()
    assert len(counts) == 18
    violated_rules = [row for row in counts if row.violations or row.after_repair]
    assert_same_rows(
        violated_rules,
        [("Negative kids_home", 1, 0), (f"Negative value in {SPEND_COLUMN}", 1, 0)],
    )


def test_radius_profile_interpolates_nearest_neighbour_distances(spark, shop):
    profile_df = clustering.dbscan_radius_profile(
        spark, shop, core_shares=(0.5, 1.0), min_points=2
    )
    assert_same_rows(profile_df.collect(), [(0.5, 0.2), (1.0, 0.6)])


def test_campaign_targets_customers_who_have_not_bought_item(spark, tmp_path):
    purchases = [(1, "['a', 'b']")] * 3 + [
        (2, "['a']"),
        (3, "['a']"),
        (3, "['b']"),
        (4, "[]"),
        (4, "[]"),
    ]
    basket_rows = [
        (invoice_id, goods, customer_id)
        for invoice_id, (customer_id, goods) in enumerate(purchases)
    ]
    input_dir = write_input_tables(
        tmp_path,
        customer_basket=basket_rows,
        customer_segments=[(customer_id, 0) for customer_id in range(5)],
    )
    assert_same_rows(
        mining.segment_campaigns(spark, input_dir).collect(),
        [(0, 1, ["a"], "b", 1.2, 1)],
    )


def test_each_cap_is_an_inclusive_upper_bound(spark, tmp_path):
    spend_caps = {
        "groceries": 100000,
        "electronics": 17000,
        "vegetables": 2500,
        "nonalcohol_drinks": 1500,
        "meat": 2600,
    }
    spend_caps |= {
        "alcohol_drinks": 2500,
        "fish": 3200,
        "hygiene": 2800,
        "videogames": 1600,
        "petfood": 900,
    }
    caps = {
        "kids_home": 8,
        "teens_home": 3,
        "number_complaints": 3,
        "distinct_stores_visited": 8,
    }
    caps |= {"lifetime_total_distinct_products": 600} | {
        f"lifetime_spend_{name}": cap for name, cap in spend_caps.items()
    }
    rows = [
        {name: cap + excess for name, cap in caps.items()}
        | {
            "row_no": row_no,
            "loyalty_card_number": 1,
            "year_first_transaction": 2025 - 25 - excess,
        }
        for row_no, excess in enumerate([0, 0.5])
    ]
    flagged_df = cleaning.threshold_outliers(
        spark, write_input_tables(tmp_path, customer_info=rows)
    )
    assert_same_rows(
        flagged_df.collect(),
        [(0, None, False, []), (1, None, True, sorted([*caps, "customer_lifetime"]))],
    )
