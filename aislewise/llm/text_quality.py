"""Text quality filters based on repetition within a document and across documents from the same host.

Boilerplate such as menus, footers and notices is detected as lines shared by many documents from one host. These lines
are removed, and documents with little left are rejected. Uses only Spark built-ins and counts lines by their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import evaluate_once, quoted
from aislewise.llm.documents import WORD_PATTERN, document_id, document_text, let
from aislewise.operators.joins import lookup_join
from aislewise.sources.storage import snapshot

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document filtering.

    A line is boilerplate if it appears in more than ``max_documents`` distinct texts from its host. To cover small
    hosts, it also qualifies if it appears in more than ``max_share`` of the host's distinct texts and in at least
    ``min_documents``. A document is rejected if fewer than ``min_words`` or less than ``min_kept_share`` of its words
    remain after boilerplate removal.
    """

    max_documents: int = 20
    max_share: float = 0.1
    min_documents: int = 5
    min_kept_share: float = 0.3
    min_words: int = 10
    max_repeat_percent: int = 20


def assess_quality(
    docs: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` fields and the following columns for each input row.

    - ``base_failed``: the text has too few words, or too many words in repeated windows.
    - ``kept``: the text passes the base checks and has enough words left after boilerplate removal.
    - ``n_removed_lines``, ``n_removed_words``, ``clean_text``: boilerplate counts and the text without those lines.

    Line comparison ignores case, whitespace, punctuation and the values of numbers. Exact duplicates of a text,
    including duplicate rows, count as one document, so duplication alone does not make a text boilerplate. Null texts
    are treated as empty and fail. Rows with a null host are grouped as one host. Empty input returns no rows. Long
    texts are evaluated in full, and other columns are ignored regardless of name.
    """
    host_key = F.xxhash64(F.col(quoted(host_col)).cast("string"))
    texts = docs.select(document_id(), document_text(), host_key.alias("host"))
    texts = texts.withColumn("document", F.xxhash64("host", "text"))
    with_stats = texts.withColumn(
        "statistics", evaluate_once(text_statistics(F.col("text")))
    )
    with_boilerplate = lookup_join(
        with_stats, _find_boilerplate(texts, limits), "document", "left"
    )

    n_words = F.col("statistics.n_words")
    n_repeated = F.col("statistics.n_repeat_words")
    removed_indices = F.coalesce("removed", F.array())
    n_removed = F.zeroifnull("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeat_percent * n_words
    )
    too_few_words_left = n_words - n_removed < F.greatest(
        F.lit(limits.min_words), limits.min_kept_share * n_words
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    return with_boilerplate.select(
        "doc_id",
        "statistics.*",
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        F.size(removed_indices).cast("bigint").alias("n_removed_lines"),
        n_removed.alias("n_removed_words"),
        let(F.split("text", "\n"), remove_boilerplate).alias("clean_text"),
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    - ``n_words`` and ``word_chars``: the number of words and their total length in characters.
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``.
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by repeated five-word windows, including the first occurrence.
    """

    def compute_counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW,
                let(_sliding_windows(words), _count_repeated_words),
            ).otherwise(0),
        }
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in counts.items()]
        )

    return let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_counts)


def _find_boilerplate(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return ``(document, removed, n_removed_words)`` per document with boilerplate; ``removed`` lists line numbers."""
    numbered_lines = texts.select(
        "host", "document", F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    normalised = F.regexp_replace(
        F.regexp_replace(F.lower("text"), "[0-9]+", "0"), r"[\s\p{Z}\p{P}]+", ""
    )
    lines = snapshot(
        numbered_lines.filter(F.col("text").rlike(WORD_PATTERN)).select(
            "host",
            "document",
            "number",
            F.xxhash64(normalised).alias("line"),
            F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words"),
        )
    )
    doc_count = F.count_distinct("document")
    host_counts = snapshot(lines.groupBy("host").agg(doc_count.alias("in_host")))
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("holders"))
    doc_frequency = F.col("holders")
    candidates = snapshot(
        line_counts.filter(
            doc_frequency >= min(limits.min_documents, limits.max_documents + 1)
        )
    )
    is_frequent = (doc_frequency > limits.max_documents) | (
        doc_frequency > limits.max_share * F.col("in_host")
    )
    frequent_lines = (
        lookup_join(candidates, host_counts, "host")
        .filter(is_frequent)
        .select("host", "line")
    )
    boilerplate = (
        lookup_join(lines, frequent_lines, ["host", "line"], "left_semi")
        .select("document", "number", "words")
        .distinct()
    )
    aggregations = F.collect_list("number").alias("removed"), F.sum("words").alias(
        "n_removed_words"
    )
    return snapshot(boilerplate.groupBy("document").agg(*aggregations))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _sliding_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words in repeated windows. Sorting makes duplicates adjacent; most texts have none and skip it."""

    def find_repeated_positions(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda pos, i: F.least(pos - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, pos: F.struct(window.alias("window"), pos.alias("place")),
    )
    return F.when(
        _count_duplicates(windows) > 0,
        let(
            let(F.sort_array(indexed_windows), find_repeated_positions),
            count_covered_words,
        ),
    ).otherwise(0)
