import hashlib
import random
from collections import Counter

import pytest

from aislewise.llm import jobs, repeated_passages
from aislewise.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    rows_match,
    split_words,
)


def brute_force(rows, window):
    tokenized_docs = [split_words(text) for _, text in rows]
    ngram_counts = Counter(
        tuple(words[i : i + window])
        for words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = [
            i
            for i in range(len(words) - window + 1)
            if ngram_counts[tuple(words[i : i + window])] > 1
        ]
        removed_indices = {
            index for start in starts for index in range(start, start + window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def test_report_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, folder_of
):
    passage = generate_text("passage", 60).split()
    original = generate_text("original", 300)
    rows = [
        (
            i,
            f"{generate_text(i, 20)}\n{' '.join(passage[i % 20 : 60 - i % 7])}\t{generate_text(-i, i)}",
        )
        for i in range(1, 41)
    ]
    rows += [
        (100 + i, replace_random_words(original, i, i % 5)) for i in range(20)
    ] + EDGE_CASE_ROWS
    report = jobs.repeated_passage_report(
        spark, folder_of(documents=documents(spark, rows))
    )
    assert rows_match(
        report,
        [
            (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
            for row in brute_force(rows, 35)
        ],
    )


@pytest.mark.parametrize("window", [1, 4, 11])
def test_removes_overlapping_repeats_across_shards_and_automata(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "AUTOMATON_WORDS", 40)
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(["a", "ab"], k=rng.randrange(40)))) for i in range(120)
    ]
    result = remove_repeated_passages(documents(spark, rows), window, shard_bytes=250)
    assert rows_match(result.drop("removed"), brute_force(rows, window))


def test_removed_spans_respect_word_and_document_boundaries(spark):
    rows = [
        (1, "x a b c y a b c"),
        (2, "xa b c"),
        (3, "p q"),
        (4, "r s"),
        (5, "p q r s"),
        (6, "A b c"),
    ]
    removed_spans = {
        row.doc_id: row.removed
        for row in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert removed_spans == {1: [(1, 4), (5, 8)], 2: [], 3: [], 4: [], 5: [], 6: []}


def test_removes_repeats_of_very_long_text_and_word(spark):
    text = " ".join(map(str, range(400_000))) + " " + "x" * 2_000_000
    result = remove_repeated_passages(
        documents(spark, [(1, text), (2, f"{text} more")])
    )
    assert rows_match(
        result.drop("removed"),
        [(1, 400_001, 400_001, ""), (2, 400_002, 400_001, "more")],
    )


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    original_window_hashes = repeated_passages.window_hashes
    monkeypatch.setattr(
        repeated_passages,
        "window_hashes",
        lambda hashes, width: original_window_hashes(hashes, width) % 5,
    )
    rows = [(i, generate_text(i, 60)) for i in range(30)]
    assert {
        row.n_removed
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    } == {0}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
