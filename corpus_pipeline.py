"""Convert raw documents to token ids for training: filter by language, deduplicate, decontaminate, mask and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full output
of the previous stage. All stages but the last return their input columns, including any extra ones. Ids may be null or
duplicated, and empty input produces empty output. Long texts are never truncated, and input columns cannot collide
with a stage's internal columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm.byte_bpe import BytePairCodec
from aislewise.llm.decontamination import drop_contaminated
from aislewise.llm.documents import document_text, read_corpus_table
from aislewise.llm.jaccard_join import drop_near_duplicates
from aislewise.llm.jobs import BYTE_RANKS_FILE
from aislewise.llm.language_id import LanguageIdentifier, drop_unidentified
from aislewise.llm.personal_data import mask_pii
from aislewise.llm.token_cache import resolve_vocabulary_path
from aislewise.sources.outputs import Outputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents where no language covers half the words.

    Null texts and texts without letters are dropped. Documents do not need a label to be kept.
    """
    return drop_unidentified(docs, LanguageIdentifier.fit(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates, including duplicate rows."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type and recompute ``n_chars`` if present. Null texts stay null and have a null length."""
    masked_df = mask_pii(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decoded_sha256``, overwriting any existing columns with those names.

    ``decoded_sha256`` is the hash of the decoded tokens and equals the hash of the text. Null text is treated as empty.
    """
    codec = BytePairCodec.from_file(resolve_vocabulary_path(BYTE_RANKS_FILE))
    ids = F.col("token_ids")["ids"]
    decoded = F.col("token_ids")["decoded"]
    token_cols = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("bigint"),
        "decoded_sha256": F.sha2(decoded, 256),
    }
    return docs.withColumn("token_ids", codec.round_trip(document_text())).withColumns(
        token_cols
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private_spans),
    ("byte_pair_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back."""
    outputs = Outputs(spark, output_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = outputs.store(name, stage(spark, docs, sf_dir))
    return docs
