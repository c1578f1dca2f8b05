"""Build a shuffled, multi-file copy of the sample tables with injected edge cases. All added values are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from aislewise.schema import CUSTOMER_NUMERIC_COLUMNS, SPEND_COLUMNS, TABLE_SCHEMAS

EDGE_CASE_NAMES = [
    "",
    ".",
    "Hs.\u2003Ana\u00a0",
    " phd . Rui",
    "Sam Lee Jr.",
    'a,"b"\r\nc\\',
    "Msc.",
    "#1",
    "NA",
    "\n",
    None,
]
EDGE_CASE_BIRTH_DATES = [
    "2005-06-09",
    "2023-06-10",
    "2001-02-29",
    "1999-1-2",
    "02/29/2000 12:00 AM",
    "01/02/2000 13:00 PM",
    None,
]
EDGE_CASE_LISTS = [
    r"""['it\'s', "it's", 'back\\slash', "say \"hi\"", 'a\tb']""",
    "[ 'a, b' ,\"[c]\",'' ]",
    "['line\nbreak', 'Kale', 'kale', 'kale ']",
    "[ ]",
    "['a',]",
    "['a' 'b']",
    "['a'] + ['b']",
    r"['open\']",
    "",
    None,
]
EDGE_CASE_NUMBERS = [None, float("nan"), float("inf"), float("-inf"), 0.0]


def write_edge_case_tables(source: Path, target: Path) -> None:
    rng = np.random.default_rng(7)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        columns = table.to_pydict()
        if name in ("customer_info", "customer_updates"):
            _inject_customer_edge_cases(columns, rng)
        elif name == "customer_basket":
            _inject_values(columns["list_of_goods"], EDGE_CASE_LISTS * 4, rng)
            _inject_values(
                columns["invoice_id"], [None, columns["invoice_id"][0]] * 100, rng
            )
        elif name == "basket_feed":
            replacements = dict(zip(columns["invoice_id"][::50], EDGE_CASE_LISTS * 3))
            columns["list_of_goods"] = list(
                map(replacements.get, columns["invoice_id"], columns["list_of_goods"])
            )
        dirty_table = pa.table(columns, schema=table.schema)
        (target / f"{name}.parquet").mkdir()
        for part, rows in enumerate(np.array_split(rng.permutation(len(table)), 3)):
            pq.write_table(
                dirty_table.take(rows),
                target / f"{name}.parquet" / f"part-{part}.parquet",
            )


def _inject_customer_edge_cases(
    columns: dict[str, list], rng: np.random.Generator
) -> None:
    for row in rng.choice(len(columns["customer_id"]), 40, replace=False):
        for name in SPEND_COLUMNS:
            columns[name][row] = 0.0
    _inject_values(columns["customer_id"], [None, columns["customer_id"][0]] * 20, rng)
    _inject_values(columns["customer_name"], EDGE_CASE_NAMES * 2, rng)
    _inject_values(columns["customer_birthdate"], EDGE_CASE_BIRTH_DATES * 2, rng)
    for name in CUSTOMER_NUMERIC_COLUMNS:
        _inject_values(columns[name], EDGE_CASE_NUMBERS, rng)
        columns[name][1] = None


def _inject_values(column: list, values: list, rng: np.random.Generator) -> None:
    for row, value in zip(rng.choice(len(column), len(values), replace=False), values):
        column[row] = value
