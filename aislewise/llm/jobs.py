"""Jobs that run each operator on a full input table and return a compact, auditable row per document or page.

The tables are ``documents (doc_id, text, lang, source)``, ``benchmark (item_id, text)``, ``pages (page_id, url, html)``
and ``embeddings (vec_id, embedding, label)``. Texts, spans and token ids are reported as digests.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import evaluate_once
from aislewise.llm import context_tree, warc
from aislewise.llm.byte_bpe import BytePairCodec
from aislewise.llm.decontamination import MatchConfig, detect_contamination
from aislewise.llm.documents import document_id, document_text, read_corpus_table
from aislewise.llm.jaccard_join import cluster_near_duplicates
from aislewise.llm.language_id import LanguageIdentifier, TrainingConfig
from aislewise.llm.lsh_forest import LshForest
from aislewise.llm.periodic_runs import RepetitionConfig, find_periodic_runs
from aislewise.llm.personal_data import CORE_RECOGNIZERS, find_pii_spans
from aislewise.llm.repeated_passages import remove_repeated_passages
from aislewise.llm.secret_scan import CORE_RULES, find_secrets
from aislewise.llm.shards import ShardedCorpus, expand_to_input_rows
from aislewise.llm.text_quality import QualityThresholds, assess_quality
from aislewise.llm.token_cache import resolve_vocabulary_path
from aislewise.llm.token_files import read_token_files, write_token_files
from aislewise.llm.vector_codes import QuantisationConfig, compress_vectors
from aislewise.llm.word_frequencies import WordFrequencies
from aislewise.operators.joins import lookup_join
from aislewise.sources.outputs import Outputs

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    ngram: int = 5,
    forest: LshForest = LshForest(),
) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), ngram, forest
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC, then read them back to report each document's start offset, length and checksum."""
    path = Outputs(spark, output_dir, "token_file_index").path("tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs,
        path,
        resolve_vocabulary_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
        by_word=True,
    )

    @F.arrow_udf("bigint")
    def checksum(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.values.to_numpy().astype("<u4", copy=False)
        return pa.array(
            [
                zlib.crc32(ids[start:end])
                for start, end in pairwise(token_lists.offsets.to_numpy())
            ],
            pa.int64(),
        )

    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark, matching)


def document_languages(
    spark: SparkSession, data_dir: str, *, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    identifier = LanguageIdentifier.fit(docs.filter(~is_held_out), training)
    predictions = docs.select(
        document_id(), is_held_out, identifier.predict(document_text()).alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.lang as lang_pred",
        "found.score",
        "bigint(size(found.spans)) as n_spans",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, then read them back to report each page's record and payload digest."""
    outputs = Outputs(spark, output_dir, "archived_pages")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), outputs.path("archives")
    )
    digests = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = warc.read_archives(
        spark,
        outputs.path("archives"),
        lambda df: df.withColumns(digests).drop("payload"),
    )
    resolved_df = warc.resolve_revisits(outputs.store("records", records), *digests)
    return resolved_df.selectExpr(
        "page_id", *digests, "record_type", "original_page_id as refers_to", "problem"
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning digests of the token ids and the decoded text."""
    codec = BytePairCodec.from_file(
        resolve_vocabulary_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        document_id(), codec.encode(document_text()).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Report each document's repetition and boilerplate metrics, and whether it passes the quality filter."""
    return assess_quality(
        read_corpus_table(spark, data_dir, "documents"), "source", limits
    ).drop("clean_text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the core PII types."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = docs.select(
        document_id(), evaluate_once(find_pii_spans(document_text())).alias("found")
    )
    return _build_span_report(
        spans_df, [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's password, key and token spans, with counts and a digest for the core secret types."""
    docs = read_corpus_table(spark, data_dir, "documents").select(document_id(), "text")
    return _build_span_report(
        find_secrets(docs).withColumnRenamed("secrets", "found"),
        [rule.kind for rule in CORE_RULES],
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, depth: int = 4
) -> DataFrame:
    """Score each text with a context-tree weighting model and a word-frequency baseline.

    Both models lowercase ASCII letters and train on all documents except a 20% holdout.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    train_df = docs.filter(~is_held_out)
    tree_model = context_tree.ContextTreeModel.fit(train_df, depth)
    word_model = WordFrequencies.fit(train_df)
    corpus = ShardedCorpus.of(docs, context_tree.SHARD_BYTES)
    return expand_to_input_rows(
        tree_model.annotate(corpus), word_model.annotate(corpus)
    ).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        F.lit(word_model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def repeated_passage_report(
    spark: SparkSession, data_dir: str, *, window: int = 35
) -> DataFrame:
    """Report how many words passage deduplication removes from each document, with a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def periodic_run_report(
    docs: DataFrame, config: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Report each document's longest periodic run (first on ties), with digests of all runs and the collapsed text."""
    longest_run_expr = (
        "array_min(transform(runs, run -> struct(-run.length as rank, run))).run"
    )
    runs_csv_expr = "concat_ws('', transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10))))"
    return (
        find_periodic_runs(docs, config)
        .withColumn("longest", F.expr(longest_run_expr))
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) as n_runs",
            "longest.*",
            "1000 * longest.length div longest.period as exponent_milli",
            f"sha2({runs_csv_expr}, 256) as runs_sha256",
            "sha2(collapsed_text, 256) as collapsed_sha256",
            "n_words",
            "n_dropped",
        )
    )


def vector_code_report(
    spark: SparkSession,
    data_dir: str,
    *,
    quantising: QuantisationConfig = QuantisationConfig(),
) -> DataFrame:
    """Report each vector's code and quantisation error, the total error for its label, and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded_df, codebooks = compress_vectors(vectors, quantising)
    # Wrap the label in a struct to make the join null-safe.
    encoded_df = encoded_df.withColumn("label", F.struct("label"))
    return lookup_join(
        encoded_df,
        encoded_df.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label",
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def _build_span_report(spans_df: DataFrame, core_kinds: Sequence[str]) -> DataFrame:
    """Summarise ``(doc_id, found)`` as a count per core kind, a digest of the core spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by the id's CRC32, so other tools can reproduce the split. Null ids belong to no fold."""
    return (
        (F.crc32(document_id().cast("string").cast("binary")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )
