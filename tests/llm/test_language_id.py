import random
import zlib
from itertools import product

import numpy as np
import pytest

from aislewise.llm import jobs
from aislewise.llm.chain_crf import ChainCrf, TrainingSequences, Features
from aislewise.llm.language_id import (
    LanguageIdentifier,
    TrainingConfig,
    drop_unidentified,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, ids_of, generate_text
from tests.support import evaluate_expression

LABELLED_ROWS = [
    (i, generate_text(i, 80, language), language)
    for i, language in enumerate([*SYLLABLES] * 40)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(documents(spark, LABELLED_ROWS))


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 1, 5, 3])
    crf = ChainCrf(rng.normal(size=(3, 4)), rng.normal(size=(3, 3)))
    tokens = rng.integers(0, 4, 12)
    expected = []
    for sequence in filter(len, np.split(tokens, lengths.cumsum())):
        totals = np.zeros((len(sequence), 3))
        for labels in map(np.array, product(range(3), repeat=len(sequence))):
            score = (
                crf.weights[labels, sequence].sum()
                + crf.transitions[labels[:-1], labels[1:]].sum()
            )
            totals[np.arange(len(sequence)), labels] += np.exp(score)
        expected.append(totals / totals.sum(axis=1, keepdims=True))
    actual = crf.marginals(Features(4, np.arange(4), np.arange(4)), tokens, lengths)
    np.testing.assert_allclose(actual, np.vstack(expected))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 1, 4])
    feature_mask = rng.random((4, 5)) < 0.6
    examples = TrainingSequences(
        Features(4, *np.nonzero(feature_mask)),
        rng.integers(0, 4, 8),
        rng.integers(0, 3, 8),
        lengths,
    )
    crf = ChainCrf(rng.normal(size=(3, 5)), rng.normal(size=(3, 3)))

    def score(tokens, labels):
        return (crf.weights[labels] * feature_mask[tokens]).sum() + crf.transitions[
            labels[:-1], labels[1:]
        ].sum()

    def log_likelihood():
        total = 0
        for indices in np.split(np.arange(8), lengths.cumsum()[:-1]):
            all_scores = [
                score(examples.tokens[indices], np.array(labels))
                for labels in product(range(3), repeat=len(indices))
            ]
            total += score(
                examples.tokens[indices], examples.labels[indices]
            ) - np.logaddexp.reduce(all_scores)
        return total

    baseline = log_likelihood()
    for params, gradient in zip(
        (crf.weights, crf.transitions), crf.gradients(examples)
    ):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_fit_uses_end_of_long_text(spark):
    prefix = generate_text(0, 3000, "cc")
    rows = [
        (i, f"{prefix} {generate_text(i, 60, language)}", language)
        for i, language in enumerate(["aa", "bb"])
    ]
    identifier = LanguageIdentifier.fit(documents(spark, rows))
    predictions = evaluate_expression(
        spark,
        identifier.predict,
        [generate_text(7, 50, "aa"), generate_text(7, 50, "bb")],
    )
    assert [pred.lang for pred in predictions] == ["aa", "bb"] and min(
        pred.score for pred in predictions
    ) > 0.9


def test_identifies_hundreds_of_languages(spark):
    def make_text(language: int, seed: int) -> str:
        """Generate text in a synthetic language from three characters unique to it."""
        rng = random.Random(seed)
        characters = [chr(0x4E00 + 3 * language + offset) for offset in range(3)]
        return " ".join("".join(rng.choices(characters, k=2)) for _ in range(3))

    rows = [
        (0, make_text(language, seed), f"{language:03}")
        for language in range(300)
        for seed in range(5)
    ]
    identifier = LanguageIdentifier.fit(
        documents(spark, rows), TrainingConfig(documents=100, steps=12)
    )
    predictions = evaluate_expression(
        spark, identifier.predict, [make_text(language, 9) for language in range(300)]
    )
    assert [pred.lang for pred in predictions] == [
        f"{language:03}" for language in range(300)
    ]


def test_held_out_documents_are_scored_without_label_leakage(spark, folder_of):
    rows = [
        (i, text, "leaked" if is_held_out(i) else language)
        for i, text, language in LABELLED_ROWS
    ]
    edge_cases = [*EDGE_CASE_ROWS, (9009, "12 + 34 = ?!")]
    predictions = jobs.document_languages(
        spark, folder_of(documents=documents(spark, rows + edge_cases))
    ).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == len(rows + edge_cases)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )
    assert [by_id[i].lang_pred for i, _, _ in LABELLED_ROWS] == [
        language for _, _, language in LABELLED_ROWS
    ]
    assert {row.doc_id for row in predictions if row.lang_pred not in SYLLABLES} == {
        9001,
        9002,
        9003,
        9009,
        None,
    }
    assert (by_id[9009].lang_pred, by_id[9009].score) == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        jobs.document_languages(spark, small_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.97


def test_detects_language_switch_and_labels_ambiguous_words_from_context(
    spark, identifier
):
    text = "kalomi rentu on e shaka miren 42 zürsch einberg on e tzung bergein schung"
    (prediction,) = evaluate_expression(spark, identifier.predict, [text])
    assert prediction.spans == [("aa", 0, 6), ("bb", 7, 14)]
    assert prediction.lang == "bb" and prediction.score == pytest.approx(
        7 / 13, abs=0.05
    )
    assert identifier.crf.transitions.argmax(axis=1).tolist() == [0, 1, 2]


def test_predict_uses_full_text(spark, identifier):
    (prediction,) = evaluate_expression(
        spark,
        identifier.predict,
        [f"{generate_text(1, 4000, 'aa')} {generate_text(2, 6000, 'cc')}"],
    )
    assert prediction.lang == "cc" and prediction.score == pytest.approx(0.6, abs=0.02)


def test_drops_documents_without_dominant_language(spark, identifier):
    mixed_text = " ".join(generate_text(1, 30, language) for language in SYLLABLES)
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (1, generate_text(1, 30)),
            (2, mixed_text),
            (3, None),
            (4, "1 2 3"),
        ],
    )
    identified_docs = drop_unidentified(docs, identifier)
    assert identified_docs.columns == docs.columns
    assert ids_of(identified_docs) == [1, 1]


def test_training_sample_is_independent_of_partitioning_and_duplicates(spark):
    input_dfs = documents(spark, LABELLED_ROWS, 1), documents(
        spark, LABELLED_ROWS[::-1] + LABELLED_ROWS[:30], 5
    )
    model_a, model_b = (
        LanguageIdentifier.fit(docs, TrainingConfig(12, per_language=1, steps=2))
        for docs in input_dfs
    )
    np.testing.assert_array_equal(model_a.crf.weights, model_b.crf.weights)


def test_handles_empty_training_set(spark):
    untrained_model = LanguageIdentifier.fit(documents(spark, []))
    assert evaluate_expression(spark, untrained_model.predict, ["words"]) == [
        ("und", 0, [])
    ]
    assert ids_of(
        drop_unidentified(documents(spark, [(1, "words"), (2, "123")]), untrained_model)
    ) == [1]


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        jobs.document_languages(
            spark, folder_of(documents=documents(spark, []))
        ).collect()
        == []
    )
