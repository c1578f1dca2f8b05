import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import jobs
from aislewise.llm.periodic_runs import RepetitionConfig, find_periodic_runs
from aislewise.llm.recompression import BACKWARD, FORWARD, Grammar
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    rows_match,
    split_words,
)


def brute_force_runs(words, config=RepetitionConfig()):
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = []
    for period in range(1, len(words) // config.min_copies + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(config.min_words, config.min_copies * period)
        for start, length in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            span = words[start : start + length]
            if not any(
                span[shorter_period:] == span[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((start, length, period))
    return sorted(runs)


def expected_report_row(doc_id, words):
    runs = brute_force_runs(words)
    removed_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    longest_run = max(runs, key=lambda run: run[1], default=None)
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2]) if runs else (None,) * 4
    )
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in removed_indices
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed_text)
    ]
    return (
        doc_id,
        len(runs),
        *longest_run_stats,
        *digests,
        len(words),
        len(removed_indices),
    )


def generate_periodic_text(seed):
    """Generate nested repeats from a small vocabulary, so that runs nest, overlap and tie in length."""
    rng, words = random.Random(seed), []
    while len(words) < seed % 300:
        unit = rng.choice(
            [words[-rng.randint(1, 25) :], rng.choices("abcA", k=rng.randint(1, 3))]
        )
        words += itertools.islice(
            itertools.cycle(unit), int(len(unit) * rng.uniform(1, 7))
        )
    return rng.choice([" ", "\n", " \t"]).join(words)


def fibonacci_text(steps):
    previous, current = ["b"], ["a"]
    for _ in range(steps):
        previous, current = current, current + previous
    return " ".join(current)


PERIODIC_ROWS = [(seed, generate_periodic_text(seed)) for seed in range(400)]


def test_report_matches_brute_force(spark):
    boundary_texts = [
        "a " * 5,
        "a " * 6,
        "a b " * 4,
        "a b " * 3 + "a",
        "a " * 6 + "b " * 6,
        f"{generate_text(1, 900)} " * 5,
    ]
    rows = [*PERIODIC_ROWS, *enumerate(boundary_texts, 500), *EDGE_CASE_ROWS]
    expected = [expected_report_row(doc_id, split_words(text)) for doc_id, text in rows]
    assert rows_match(jobs.periodic_run_report(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "repetition", [RepetitionConfig(1, 2), RepetitionConfig(20, 3)]
)
def test_runs_match_brute_force_with_custom_thresholds(spark, repetition):
    texts = dict([*PERIODIC_ROWS[::5], (1000, fibonacci_text(13))])
    for row in find_periodic_runs(
        documents(spark, texts.items()), repetition
    ).collect():
        assert [tuple(run) for run in row.runs] == brute_force_runs(
            split_words(texts[row.doc_id]), repetition
        )


def test_runs_do_not_cross_document_boundaries(spark):
    rows = [(1, "a a a a"), (2, "a a a a"), (3, "x a b a b a b a b a y")]
    result = find_periodic_runs(documents(spark, rows, partitions=1))
    assert rows_match(
        result.select("doc_id", "collapsed_text"),
        [(1, "a a a a"), (2, "a a a a"), (3, "x a b y")],
    )


def test_finds_run_in_text_requiring_multiple_grid_batches(spark):
    (row,) = find_periodic_runs(
        documents(spark, [(1, "first " + "a b c " * 200_000 + "last")])
    ).collect()
    assert ([tuple(run) for run in row.runs], row.collapsed_text) == (
        [(1, 600_000, 3)],
        "first a b c last",
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.periodic_run_report(documents(spark, [])).collect() == []


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=4), st.integers(1, 6)
        ),
        max_size=6,
    )
)
def test_common_extensions_match_brute_force(repeats):
    sequence = [3, *(symbol for unit, count in repeats for symbol in unit * count), 4]
    grammar = Grammar(np.array(sequence))
    pairs = list(itertools.combinations(range(len(sequence)), 2))
    for direction, step in ((FORWARD, 1), (BACKWARD, -1)):
        expected = [
            [x == y for x, y in zip(sequence[a::step], sequence[b::step])].index(False)
            for a, b in pairs
        ]
        assert (
            grammar.common_extensions(*np.array(pairs).T, direction).tolist()
            == expected
        )


def test_periodic_sequence_compresses_to_small_grammar():
    grammar = Grammar(np.tile([0, 1, 1, 2, 0, 2], 50_000))
    assert grammar.symbol_count < 30
    assert grammar.lengths[grammar.largest[FORWARD, 0]] == 300_000
