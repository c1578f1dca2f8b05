"""Detect passwords, keys and tokens using only Spark's built-in functions.

Each rule's regex is converted to a Boolean trigram query and evaluated against an inverted index. The regex then runs
only on the candidate documents. A rule with no required trigrams falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import evaluate_once, quoted, text
from aislewise.llm.documents import running_sums
from aislewise.llm.personal_data import mask_spans
from aislewise.llm.trigram_index import TrigramIndex
from aislewise.llm.trigram_queries import all_of, build_trigram_query, trigrams_in


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags a ``pattern`` match if its capture ``group`` has at least ``min_length`` characters.

    The pattern uses Java regex syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Additional rules based on the published formats of common credentials.
RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\r?\n[A-Za-z0-9+/=]++)*+",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-].{3})[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("bearer", r"(?i)authorization: *+bearer ++[\w.~+/-]{16,}+=*+"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}+"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}+"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}+"),
    SecretRule("google", r"AIza[\w-]{35}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(kind, start, end)`` spans sorted by start, then by rule order.

    Each span covers a full match as a zero-based, half-open range of code points. Each rule uses its leftmost
    non-overlapping matches, and a match that is too short is dropped without being rescanned. Spans from different
    rules may overlap. If no ``index`` of these documents is given, one is built for the trigrams the rules need.

    Null and empty texts have no secrets, and long texts are scanned in full. IDs may be null or duplicated, duplicate
    rows each get a result, and empty input returns no rows. An existing ``secrets`` column is replaced; others are kept.
    """
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError(
            "A scan needs at least one rule, and each rule a kind of its own"
        )
    index = index or TrigramIndex.build(docs, trigrams_in(all_of(queries.values())))
    candidates = index.with_candidacy(docs.drop("secrets"), queries)
    rule_results = F.expr(
        f"filter(array({', '.join(map(_build_match_expr, rules, count()))}), one -> size(one.matches) > 0)"
    )
    sorted_spans = F.transform(
        F.sort_array(F.flatten(F.transform(rule_results, _extract_secret_spans))),
        lambda entry: entry["span"],
    )
    return candidates.withColumn("secrets", evaluate_once(sorted_spans)).select(
        "row.*", "secrets"
    )


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """Run ``find_secrets`` and replace each secret in ``text`` with its kind. Spans refer to the original text."""
    return find_secrets(docs, rules, index).withColumn(
        "text", mask_spans(F.col("text").cast("string"), F.col("secrets"))
    )


def _build_match_expr(rule: SecretRule, rank: int) -> str:
    """Build SQL for a rule's matches, groups and surrounding gaps; null if the text is pruned or has no match."""
    regex_args = f"string(row.text), {text(rule.pattern)}"
    groups_expr = (
        f"regexp_extract_all({regex_args}, {rule.group})" if rule.group else "found"
    )
    struct_expr = f"""struct({rank} as rank, {text(rule.kind)} as kind, {rule.min_length} as min_length,
                          found as matches, {groups_expr} as groups, split({regex_args}) as gaps)"""
    match_expr = f"transform(array(regexp_extract_all({regex_args}, 0)), found -> if(size(found) > 0, {struct_expr}, null))[0]"
    return f"if(admitted.{quoted(rule.kind)}, {match_expr}, null)"


def _extract_secret_spans(verified: Column) -> Column:
    """Return ``(start, rank, span)`` for one rule's secrets. End offsets are running sums of gap and match lengths."""
    matches = verified["matches"]
    gaps = verified["gaps"]
    groups = verified["groups"]

    def build_ranked_span(end: Column, i: Column) -> Column:
        kind = verified["kind"].alias("kind")
        start = (end - F.length(matches[i])).alias("start")
        return F.struct(
            start,
            verified["rank"],
            F.struct(kind, start, end.alias("end")).alias("span"),
        )

    ends = running_sums(
        F.transform(matches, lambda match, i: F.length(gaps[i]) + F.length(match))
    )
    return F.filter(
        F.transform(ends, build_ranked_span),
        lambda _, i: F.length(groups[i]) >= verified["min_length"],
    )
