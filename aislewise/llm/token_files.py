"""Read and write tokenized corpora as ORC files.

Each document is one row with its token IDs in an integer array, which ORC run-length encodes. Rows are sorted by
ascending ``doc_id``, so stripe and row group statistics prune most of a file for range queries, and Bloom filters do
the same for point lookups. Stripes can be read independently by parallel tasks.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from aislewise.functions.sql import integers
from aislewise.llm.arrays import to_list_array, lengths_to_offsets, split_batches
from aislewise.llm.documents import corpus_bytes, document_id, document_text
from aislewise.llm.token_cache import TokenCache, assemble_token_ids
from aislewise.llm.words import TokenizedTexts
from aislewise.sources.storage import publish

# ``part`` is the file's sequence number, and ``offset`` is the number of tokens before a document in that file.
FILE_SCHEMA = (
    "doc_id bigint, part bigint, offset bigint, n_tokens bigint, token_ids array<int>"
)
BATCH_BYTES = 8 << 20
WORDS_PER_CALL = 48
TRAILING_PUNCTUATION = ".,;:!?"
# Sample text used to detect tokenizers that do not support word-by-word encoding.
PROBE_TEXT = "One, two;  Three: it's\n4.5 km. Why? STOP! Straße."


@dataclass(frozen=True)
class TokenFileLayout:
    """ORC layout: about ``text_bytes_per_file`` of input per file, and a row index entry every ``index_stride`` rows."""

    text_bytes_per_file: int = 256 << 20
    stripe_bytes: int = 16 << 20
    index_stride: int = 1000
    false_positive_rate: float = 0.01

    def options(self) -> dict[str, str]:
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "1000",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_stride),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    by_word: bool = False,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each text without special tokens, append ``end_id``, and write the rows sorted by ascending ``doc_id``.

    ``by_word`` produces the same token IDs much faster by encoding each word once per task. It requires a tokenizer
    that lowercases, drops whitespace, and never merges across whitespace or between letters and punctuation. Other
    tokenizers are rejected.

    Null and empty texts produce only ``end_id``. Null document IDs sort last, ties are broken by text hash, and
    duplicate rows are preserved. Empty input produces a directory that reads as zero rows. Long texts are encoded in
    full, each into a single row. Other columns are ignored regardless of name.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    if by_word and not _supports_word_encoding(definition):
        raise ValueError(f"{tokenizer_file} does not give the same ids word by word")
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_files = max(
        parallelism, math.ceil(corpus_bytes(docs) / layout.text_bytes_per_file)
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.asc("tie")
    texts = docs.select(document_id(), document_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    sorted_texts = texts.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encode = partial(_encode_partition, definition, end_id, by_word)
    publish(
        docs.sparkSession,
        path,
        sorted_texts.mapInArrow(encode, FILE_SCHEMA)
        .write.options(**layout.options())
        .orc,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)`` rows, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes. Computing per-file totals does not read the token IDs.
    """
    df = spark.read.schema(FILE_SCHEMA).orc(path)
    token_counts = dict(df.groupBy("part").agg(F.sum("n_tokens")).collect())
    part_offsets = lengths_to_offsets(
        [token_counts.get(part, 0) for part in range(max(token_counts, default=0))]
    )
    return df.selectExpr(
        "doc_id",
        f"{integers(part_offsets, 'bigint')}[part] + offset as start",
        "n_tokens",
        "token_ids",
    )


def _encode_partition(
    definition: str, end_id: int, by_word: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = (_make_word_encoder if by_word else _make_text_encoder)(
        _load_tokenizer(definition)
    )
    tokens_written = 0
    for batch in split_batches(batches, limit=BATCH_BYTES):
        encoded = encode(batch["text"])
        bounds = encoded.offsets.to_numpy()
        offsets = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId()),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_list_array(
                    np.insert(encoded.values.to_numpy(), bounds[1:], end_id), offsets
                ),
            }
        )
        tokens_written += offsets[-1]


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark allocates one core per task, so the library's thread pool would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Treat special tokens in the input as plain text so they cannot terminate a document.
    tokenizer.encode_special_tokens = True
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    return lambda texts: pa.array(
        [_ids(tokenizer, text) for text in texts.to_pylist()], pa.list_(pa.int32())
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    """Build a caching encoder that batches uncached words, one per line. Adds a newline token as the delimiter."""
    tokenizer.add_tokens([AddedToken("\n", normalized=False)])

    def encode_words(words: list[str]) -> pa.ListArray:
        texts = (
            "\n".join([*words[i : i + WORDS_PER_CALL], ""])
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(_ids(tokenizer, text) for text in texts), np.int32
        )
        delimiter_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
        return to_list_array(
            np.delete(ids, delimiter_indices),
            np.append(0, delimiter_indices - np.arange(len(delimiter_indices))),
        )

    def encode(texts: pa.Array) -> pa.ListArray:
        words = TokenizedTexts.of(texts)
        pieces = TokenizedTexts.of(_normalise_words(words.vocabulary))
        word_ids = assemble_token_ids(
            cache.ids_of(pieces.vocabulary), pieces.codes, pieces.offsets
        )
        return assemble_token_ids(word_ids, words.codes, words.offsets)

    cache = TokenCache(encode_words, pa.string())
    return encode


def _normalise_words(words: pa.Array) -> pa.Array:
    """Lowercase ASCII words and split off trailing punctuation, so ``Word,`` becomes ``word ,``.

    Non-ASCII words are left unchanged because case can affect how they are normalised.
    """
    words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    prefixes = pc.utf8_slice_codeunits(words, 0, -1)
    last_chars = pc.utf8_slice_codeunits(words, -1)
    should_split = pc.and_(
        pc.ascii_is_alpha(prefixes),
        pc.is_in(last_chars, pa.array(list(TRAILING_PUNCTUATION))),
    )
    return pc.if_else(
        should_split, pc.binary_join_element_wise(prefixes, last_chars, " "), words
    )


def _supports_word_encoding(definition: str) -> bool:
    tokenizer = _load_tokenizer(definition)
    return [_ids(tokenizer, PROBE_TEXT)] == _make_word_encoder(tokenizer)(
        pa.array([PROBE_TEXT])
    ).to_pylist()
