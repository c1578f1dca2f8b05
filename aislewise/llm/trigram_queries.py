"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

A query is a trigram, or an ``AllOf`` or ``AnyOf`` of subqueries. Trigrams are three visible ASCII characters,
lowercased so that one index serves patterns in any case. A query is a prefilter: it may return false positives, but
never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

TRIGRAM = "[!-~]{3}"
# A subpattern that matches more strings than this is tracked only by its prefixes, suffixes and trigrams.
MAX_EXACT_STRINGS = 16

# Syntax that Python and Spark interpret differently: nested and intersected classes, \v, \0, and the u and x flags.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0]|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return the pattern's query, or ``MATCH_ALL`` if it has no required trigrams or uses Java-only syntax."""
    try:
        return (
            MATCH_ALL
            if _JAVA_ONLY_SYNTAX.search(pattern)
            else _analyse_sequence(syntax.parse(pattern)).query
        )
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> frozenset[str]:
    return (
        frozenset([query])
        if isinstance(query, str)
        else frozenset().union(*map(trigrams_in, query.terms))
    )


def all_of(terms: Iterable[Query]) -> Query:
    return _combine_terms(AllOf, terms)


def any_of(terms: Iterable[Query]) -> Query:
    terms = list(terms)
    return MATCH_ALL if MATCH_ALL in terms else _combine_terms(AnyOf, terms)


def _combine_terms(query_type: type[AllOf | AnyOf], terms: Iterable[Query]) -> Query:
    flattened = frozenset().union(
        *[term.terms if isinstance(term, query_type) else [term] for term in terms]
    )
    return next(iter(flattened)) if len(flattened) == 1 else query_type(flattened)


def _contains_any_query(strings: Iterable[str]) -> Query:
    return any_of(all_of(re.findall(f"(?=({TRIGRAM}))", string)) for string in strings)


def _cross_concat(left: Iterable[str], right: Iterable[str]) -> frozenset[str]:
    return frozenset(map("".join, product(left, right)))


def _limit_affixes(affixes: Iterable[str]) -> frozenset[str]:
    """Collapse an oversized affix set to the empty string, which is a prefix and suffix of every match."""
    affixes = frozenset(affixes)
    return affixes if len(affixes) <= MAX_EXACT_STRINGS else frozenset([""])


@dataclass(frozen=True)
class _MatchInfo:
    """Analysis of a subpattern: every match has a prefix in ``heads``, has a suffix in ``tails`` and satisfies
    ``query``. ``spellings`` holds the exact set of matching strings if that set is small enough.
    """

    heads: frozenset[str] = frozenset([""])
    tails: frozenset[str] = frozenset([""])
    query: Query = MATCH_ALL
    spellings: frozenset[str] | None = None

    @classmethod
    def exactly(cls, strings: Iterable[str]) -> _MatchInfo:
        strings = frozenset(strings)
        prefixes = _limit_affixes(s[:2] for s in strings)
        suffixes = _limit_affixes(s[-2:] for s in strings)
        return cls(
            prefixes,
            suffixes,
            _contains_any_query(strings),
            strings if len(strings) <= MAX_EXACT_STRINGS else None,
        )

    def then(self, other: _MatchInfo) -> _MatchInfo:
        if (
            self.spellings
            and other.spellings
            and len(self.spellings) * len(other.spellings) <= MAX_EXACT_STRINGS
        ):
            return _MatchInfo.exactly(_cross_concat(self.spellings, other.spellings))
        prefixes = (
            _limit_affixes(s[:2] for s in _cross_concat(self.spellings, other.heads))
            if self.spellings
            else self.heads
        )
        suffixes = (
            _limit_affixes(s[-2:] for s in _cross_concat(self.tails, other.spellings))
            if other.spellings
            else other.tails
        )
        boundary_query = _contains_any_query(
            _limit_affixes(_cross_concat(self.tails, other.heads))
        )
        return _MatchInfo(
            prefixes, suffixes, all_of([self.query, boundary_query, other.query])
        )

    def otherwise(self, other: _MatchInfo) -> _MatchInfo:
        if self.spellings and other.spellings:
            return _MatchInfo.exactly(self.spellings | other.spellings)
        prefixes = _limit_affixes(self.heads | other.heads)
        suffixes = _limit_affixes(self.tails | other.tails)
        return _MatchInfo(prefixes, suffixes, any_of([self.query, other.query]))


_UNKNOWN = _MatchInfo()
_EMPTY = _MatchInfo.exactly([""])


def _analyse_sequence(parts: Iterable[tuple]) -> _MatchInfo:
    return reduce(_MatchInfo.then, (_analyse_node(*part) for part in parts), _EMPTY)


def _analyse_node(opcode: int, argument: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, argument)])
        case syntax.IN:
            return _analyse_char_class(argument)
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.ATOMIC_GROUP:
            return _analyse_sequence(argument)
        case syntax.BRANCH:
            return reduce(_MatchInfo.otherwise, map(_analyse_sequence, argument[-1]))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            return _analyse_repeat(_analyse_sequence(body), min_repeats, max_repeats)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY
    return _UNKNOWN


def _analyse_char_class(members: Iterable[tuple]) -> _MatchInfo:
    characters = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return _UNKNOWN
        low, high = argument if opcode == syntax.RANGE else (argument, argument)
        if not chr(high).isascii():
            return _UNKNOWN
        characters.update(chr(code).lower() for code in range(low, high + 1))
    return _MatchInfo.exactly(characters)


def _analyse_repeat(body: _MatchInfo, min_repeats: int, max_repeats: int) -> _MatchInfo:
    """Analyse a repetition by unrolling it at most three times, since further copies add no new trigrams."""
    if (min_repeats, max_repeats) == (0, 1):
        return body.otherwise(_EMPTY)
    required = reduce(_MatchInfo.then, [body] * min(min_repeats, 3), _EMPTY)
    return (
        required
        if min_repeats == max_repeats <= 3
        else _MatchInfo(required.heads, required.tails, required.query)
    )
