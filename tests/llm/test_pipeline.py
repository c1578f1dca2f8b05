from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm.byte_bpe import BytePairCodec
from aislewise.llm.jobs import BYTE_RANKS_FILE
from aislewise.llm.token_cache import resolve_vocabulary_path
from aislewise.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    replace_random_words,
    ids_of,
    generate_text,
    rows_match,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_consumes_previous_stage_output(spark, folder_of, tmp_path):
    clean_rows = [
        (i, generate_text(i, 120, language), language)
        for i, language in enumerate([*SYLLABLES] * 10)
    ]
    clean_rows += [
        (30, generate_text(30, 20_000), None),
        (None, generate_text(31, 50), "aa"),
    ]
    benchmark_text = generate_text("item", 30)
    email_body = generate_text("letter", 50)
    unidentifiable_rows = [(40, None, "aa"), (41, "", None), (42, "1234 !!", "bb")]
    duplicate_rows = [
        clean_rows[0],
        (50, clean_rows[1][1], "bb"),
        (51, replace_random_words(clean_rows[2][1], 0, 1), "cc"),
    ]
    # The email address is fictitious.
    pii_row = (70, f"{email_body} ann@example.org", "aa")
    contaminated_row = (60, f"{generate_text(60, 50)} {benchmark_text}", "aa")
    rows = [
        *clean_rows,
        *unidentifiable_rows,
        *duplicate_rows,
        contaminated_row,
        pii_row,
    ]
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    data_dir = folder_of(
        documents=docs,
        benchmark=create_small_df(spark, [(1, benchmark_text)], BENCHMARK_SCHEMA),
    )

    result = corpus_pipeline.run(spark, data_dir, output_dir=str(tmp_path))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == docs.columns for df in stage_dfs[:-1])
    assert ids_of(stage_dfs[0]) == [0, *range(31), 50, 51, 60, 70, None]
    assert ids_of(stage_dfs[1]) == [*range(31), 60, 70, None]
    assert ids_of(stage_dfs[2]) == [*range(31), 70, None]
    decoded = (
        BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS_FILE))
        .decode(F.col("token_ids"))
        .cast("string")
    )
    expected_texts = [row[:2] for row in clean_rows] + [(70, f"{email_body} [EMAIL]")]
    assert rows_match(
        result.select("doc_id", decoded, "n_chars"),
        [(i, text, len(text)) for i, text in expected_texts],
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [9001, 9002, 9003, None]),
        ("near_duplicates", [9006]),
        ("decontamination", [9006, 9006]),
        ("personal_data", []),
        ("byte_pair_encoding", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, folder_of, name, dropped):
    docs = documents(
        spark, [(*row, "aa" if i % 2 else None) for i, row in enumerate(EDGE_CASE_ROWS)]
    )
    data_dir = folder_of(
        benchmark=create_small_df(
            spark,
            [(1, generate_text("repeated row", 50)), (None, None)],
            BENCHMARK_SCHEMA,
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert result.columns[: len(docs.columns)] == docs.columns
    assert Counter(row.doc_id for row in result.collect()) + Counter(
        dropped
    ) == Counter(row[0] for row in EDGE_CASE_ROWS)


def test_encode_tokens_round_trips_text(spark, tmp_path):
    result = corpus_pipeline.encode_tokens(
        spark, documents(spark, EDGE_CASE_ROWS), str(tmp_path)
    )
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert rows_match(result.select("doc_id", "decoded_sha256"), digests)
    assert (
        result._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )


def test_empty_corpus_returns_no_rows(spark, folder_of):
    data_dir = folder_of(
        documents=documents(spark, []),
        benchmark=create_small_df(spark, [], BENCHMARK_SCHEMA),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
