"""An inverted index from trigrams to documents, built and queried using only Spark's built-in functions.

Posting lists are stored as bitmaps, one per *block* of 64 consecutive IDs. Intersection and union are computed per
block with ``&`` and ``|``, and a trigram that appears in every document does not cause data skew.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import text
from aislewise.llm.documents import document_id, document_text
from aislewise.llm.trigram_queries import (
    MATCH_ALL,
    TRIGRAM,
    AllOf,
    Query,
    all_of,
    any_of,
    trigrams_in,
)
from aislewise.operators.joins import Lookup
from aislewise.sources.storage import snapshot

BLOCK_BITS = 6
# Long texts are split into overlapping chunks so that only one chunk's trigrams are in memory at a time.
CHUNK_CHARS = 16_384

_CHUNK_PATTERN = f"(?s)(?=(.{{3,{CHUNK_CHARS + 2}}})).{{1,{CHUNK_CHARS}}}"


@dataclass(frozen=True)
class TrigramIndex:
    """An index of ``(trigram, block, members)`` postings for the trigrams in ``vocabulary`` (all trigrams if None).

    Rows that share an ID are indexed as one document, and null IDs are indexed as 0. Both can only add false positives.
    """

    postings: DataFrame
    vocabulary: frozenset[str] | None = None

    @classmethod
    def build(
        cls, docs: DataFrame, vocabulary: Collection[str] | None = None
    ) -> TrigramIndex:
        """Index the full text of each document. Files are sorted by trigram so that searches can skip most pages."""
        chunks = F.regexp_extract_all(document_text(), F.lit(_CHUNK_PATTERN))
        trigrams = F.array_distinct(
            F.regexp_extract_all("piece", F.lit(f"(?=({TRIGRAM}))"))
        )
        doc_trigrams = (
            docs.select(
                _block_id(), _member_bitmask(), F.explode(chunks).alias("piece")
            )
            .select("block", "member", F.explode(trigrams).alias("trigram"))
            .withColumn("trigram", F.lower("trigram"))
        )
        if vocabulary is not None:
            vocabulary = frozenset(vocabulary)
            doc_trigrams = doc_trigrams.filter(_trigram_filter_expr(vocabulary))
        postings = doc_trigrams.groupBy("trigram", "block").agg(
            F.bit_or("member").alias("members")
        )
        return cls(
            snapshot(postings.sortWithinPartitions("trigram", "block")), vocabulary
        )

    def with_candidacy(
        self, docs: DataFrame, queries: Mapping[str, Query]
    ) -> DataFrame:
        """Return ``(row, admitted)``: each row of the indexed table and a struct flagging the queries it may match."""
        queries = {name: self._answerable(query) for name, query in queries.items()}
        selective_queries = list(
            dict.fromkeys(query for query in queries.values() if query != MATCH_ALL)
        )
        df = docs.select(_block_id(), _member_bitmask(), F.struct("*").alias("row"))
        if selective_queries:
            df = Lookup.stored(self._search(selective_queries)).join(
                df, "block", "left"
            )

        def is_candidate(query: Query) -> Column:
            if query == MATCH_ALL:
                return F.lit(True)
            return (
                F.zeroifnull(f"hits_{selective_queries.index(query)}").bitwiseAND(
                    F.col("member")
                )
                != 0
            )

        candidate_flags = F.struct(
            *[is_candidate(query).alias(name) for name, query in queries.items()]
        )
        return df.select("row", candidate_flags.alias("admitted"))

    def _answerable(self, query: Query) -> Query:
        """Relax the query by replacing unindexed trigrams with ``MATCH_ALL``."""
        if isinstance(query, str):
            return (
                query
                if self.vocabulary is None or query in self.vocabulary
                else MATCH_ALL
            )
        return (all_of if isinstance(query, AllOf) else any_of)(
            map(self._answerable, query.terms)
        )

    def _search(self, queries: list[Query]) -> DataFrame:
        """Return ``(block, hits_0, hits_1, ...)``, with one bitmap per query, for blocks with at least one hit."""
        query_postings = self.postings.filter(
            _trigram_filter_expr(trigrams_in(all_of(queries)))
        )
        block_postings = query_postings.groupBy("block").agg(
            F.expr("map_from_entries(collect_list(struct(trigram, members))) as lists")
        )
        hit_cols = [f"hits_{i}" for i in range(len(queries))]
        hits = F.struct(
            *[
                F.expr(_bitmap_expr(query)).alias(name)
                for name, query in zip(hit_cols, queries)
            ]
        )
        return block_postings.select("block", F.inline(F.array(hits))).filter(
            f"({' | '.join(hit_cols)}) != 0"
        )


def _trigram_filter_expr(trigrams: Collection[str]) -> str:
    return (
        f"trigram in ({', '.join(map(text, sorted(trigrams)))})"
        if trigrams
        else "false"
    )


def _bitmap_expr(query: Query) -> str:
    if isinstance(query, str):
        return f"coalesce(lists[{text(query)}], 0)"
    return f"({(' & ' if isinstance(query, AllOf) else ' | ').join(sorted(map(_bitmap_expr, query.terms)))})"


def _block_id() -> Column:
    return F.shiftright(F.zeroifnull(document_id()), BLOCK_BITS).alias("block")


def _member_bitmask() -> Column:
    bit_position = F.pmod(F.zeroifnull(document_id()), F.lit(1 << BLOCK_BITS)).cast(
        "int"
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position).alias(
        "member"
    )
