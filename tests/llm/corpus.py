"""Small test corpora. All texts, names and numbers are synthetic."""

import random
import re

from aislewise.sources.tables import create_small_df

COLUMNS = "doc_id bigint, text string, lang string, source string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ren", "tu", "sha", "on", "e"],
    "bb": ["zür", "sch", "ein", "berg", "tz", "ung", "on", "e"],
    "cc": ["ción", "ña", "que", "rro", "ado", "ll", "on", "e"],
}
# Column names that the operators use internally, plus some that need quoting.
COLLIDING_COLUMNS = (
    "row row_key shard copies place size host document statistics removed found ids tie part offset draw rank held_out "
    "score n_words n_tokens kept spans edits set_id _task digest payload page first count a.b"
).split()


def generate_text(seed, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "naïve 😀 é İß 日本語 joined\x00nul \x1c sep line ÿ"),
    (9006, generate_text("repeated row", 50)),
    (9006, generate_text("repeated row", 50)),
    (9007, generate_text("one id", 45)),
    (9007, generate_text("two texts", 45)),
    (None, generate_text("no id", 40)),
    (None, None),
    (-(2**63), generate_text("long", 30_000)),
    (2**63 - 1, "x" * 50_000),
    (9008, "ha " * 3000),
]


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, with extra columns to test name collisions."""
    df = create_small_df(spark, [(*row, None, None)[:4] for row in rows], COLUMNS)
    return df.selectExpr(
        "*", *[f"'extra' as `{name}`" for name in COLLIDING_COLUMNS]
    ).repartition(partitions)


def rows_match(df, expected) -> bool:
    return sorted((tuple(row) for row in df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def ids_of(df) -> list:
    return sorted(
        (row.doc_id for row in df.select("doc_id").collect()),
        key=lambda doc_id: (doc_id is None, doc_id),
    )
