"""Partition a corpus into size-bounded shards that communicate by exchanging hashes.

Some operators need a corpus-level value for every word or byte of every document. One row per value would be many
times larger than the corpus, and there are too many values to broadcast. Instead, each shard sends its distinct keys,
packed into one row per bucket, and receives packed responses. Even a hot key costs only one entry per shard.

Texts are shuffled once: all passes over the shards within a query reuse the same shuffle files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    to_binary_array,
    from_binary_array,
    iter_text_chunks,
    run_starts,
)
from aislewise.llm.documents import corpus_bytes, document_id, document_text, row_key

SHARDS_PER_BUCKET = 8
# Keys are first reduced modulo this prime so that all their bits affect the bucket assignment.
BUCKET_PRIME = 1_000_000_007

Columns = Mapping[str, np.ndarray | pa.Array]
# Maps texts to their 64-bit keys, returned as a flat array and its offsets.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus of ``(shard, doc_id, text, copies)`` rows. Input rows with the same ID and text are processed once."""

    documents: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int) -> ShardedCorpus:
        """Hash-partition documents by ID and text, which spreads hosts and duplicate groups evenly across shards."""
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_shards = max(parallelism, math.ceil(corpus_bytes(docs) / shard_bytes))
        sharded_docs = docs.select(
            F.pmod(row_key(), F.lit(n_shards)).alias("shard"),
            document_id(),
            document_text(),
        )
        documents = (
            sharded_docs.repartition("shard")
            .groupBy("shard", "doc_id", "text")
            .agg(F.count("*").alias("copies"))
        )
        return cls(documents, max(parallelism, math.ceil(n_shards / SHARDS_PER_BUCKET)))

    def send(self, func: Callable[[pa.Array], Columns], schema: str) -> DataFrame:
        """Apply ``func(texts)`` to each shard and add the shard ID to its output rows as ``sender``."""

        def process_shard(documents: pa.Table) -> pa.Table:
            return _with_sender_shard(
                func(_get_texts(_sort_documents(documents))), documents
            )

        return self.documents.groupBy("shard").applyInArrow(
            process_shard, f"{schema}, sender bigint"
        )

    def reply(
        self,
        messages: DataFrame,
        func: Callable[[pa.Array, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``send``, but call ``func(texts, received)`` with the ``messages`` addressed to each shard."""

        def process_shard(documents: pa.Table, received: pa.Table) -> pa.Table:
            return _with_sender_shard(
                func(_get_texts(_sort_documents(documents)), received), documents
            )

        return self._with(messages).applyInArrow(
            process_shard, f"{schema}, sender bigint"
        )

    def annotate(
        self,
        messages: DataFrame,
        func: Callable[[pa.Array, pa.Table], Columns],
        schema: str,
    ) -> DataFrame:
        """Like ``reply``, but ``func`` returns one row per text. Finalise the result with ``expand_to_input_rows``."""

        def process_shard(documents: pa.Table, received: pa.Table) -> pa.Table:
            documents = _sort_documents(documents)
            metadata = {name: documents[name] for name in ("shard", "doc_id", "copies")}
            return pa.table(
                {
                    **metadata,
                    "place": np.arange(len(documents)),
                    **func(_get_texts(documents), received),
                }
            )

        return self._with(messages).applyInArrow(
            process_shard, f"shard long, doc_id long, copies long, place long, {schema}"
        )

    def look_up(
        self,
        extract_keys: KeyFunction,
        build_lookup: Callable[[DataFrame], DataFrame],
        summarise: Callable[[np.ndarray, np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Look up each text's keys in an arbitrarily large table and annotate the text with a summary of the values.

        ``build_lookup`` receives all distinct keys in a ``key`` column and returns ``(key, value double)``; missing
        keys default to 0. ``summarise`` receives the values for a batch of texts as a flat array and its offsets.
        """
        buckets = self.buckets

        def get_distinct_keys(texts: pa.Array) -> np.ndarray:
            return _distinct_keys(
                np.concatenate(
                    [
                        _distinct_keys(extract_keys(chunk)[0])
                        for chunk in iter_text_chunks(texts)
                    ]
                )
            )

        def get_requested_keys(bucket_requests: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "key": _distinct_keys(
                        from_binary_array(bucket_requests["keys"], np.int64)[0]
                    )
                }
            )

        def resolve_requests(bucket_requests: pa.Table, lookup: pa.Table) -> pa.Table:
            keys, offsets = from_binary_array(bucket_requests["keys"], np.int64)
            values = (
                lookup["value"]
                .take(pc.index_in(keys, lookup["key"]))
                .fill_null(0.0)
                .to_numpy()
            )
            return pa.table(
                {
                    "shard": bucket_requests["sender"],
                    "bucket": bucket_requests["bucket"],
                    "values": to_binary_array(values, offsets),
                }
            )

        def summarise_shard(texts: pa.Array, responses: pa.Table) -> Columns:
            encoded_chunks = [
                (pa.array(keys).dictionary_encode(), offsets)
                for keys, offsets in map(extract_keys, iter_text_chunks(texts))
            ]
            requested_keys = _distinct_keys(
                np.concatenate([keys.dictionary for keys, _ in encoded_chunks])
            )
            values = np.empty(len(requested_keys))
            values[_bucket_order(requested_keys, buckets)[0]] = from_binary_array(
                responses.sort_by("bucket")["values"], np.float64
            )[0]
            summaries = [
                summarise(
                    values[np.searchsorted(requested_keys, keys.dictionary)][
                        keys.indices.to_numpy()
                    ],
                    offsets,
                )
                for keys, offsets in encoded_chunks
            ]
            return {
                name: np.concatenate([summary[name] for summary in summaries])
                for name in summaries[0]
            }

        requests = self.send(
            lambda texts: pack_by_bucket(get_distinct_keys(texts), buckets),
            "bucket bigint, keys binary",
        )
        lookup = build_lookup(
            requests.groupBy("bucket").applyInArrow(get_requested_keys, "key bigint")
        )
        lookup = lookup.select(
            "key",
            "value",
            (F.pmod("key", F.lit(BUCKET_PRIME)) % buckets).alias("bucket"),
        )
        cogrouped = requests.groupBy("bucket").cogroup(lookup.groupBy("bucket"))
        return self.annotate(
            cogrouped.applyInArrow(
                resolve_requests, "shard bigint, bucket bigint, values binary"
            ),
            summarise_shard,
            schema,
        )

    def _with(self, messages: DataFrame):
        # The messages derive from the documents, so re-alias the columns to avoid ambiguous references in the cogroup.
        documents = self.documents.toDF(*self.documents.columns)
        return documents.groupBy("shard").cogroup(messages.groupBy("shard"))


def expand_to_input_rows(annotated: DataFrame, *others: DataFrame) -> DataFrame:
    """Join annotations of the same corpus and return them with ``doc_id``, one row per original input row."""
    for other in others:
        annotated = annotated.join(other.drop("doc_id", "copies"), ["shard", "place"])
    expanded = annotated.withColumn(
        "copies", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    )
    return expanded.drop("shard", "place", "copies")


def pack_by_bucket(keys: np.ndarray, buckets: int, **payloads: np.ndarray) -> Columns:
    """Pack keys and their parallel payload arrays into one row per bucket: ``(bucket, keys, *payloads)``."""
    order, bucket_ids = _bucket_order(keys, buckets)
    starts = run_starts(bucket_ids)
    offsets = np.append(starts, len(keys))
    packed = {
        name: to_binary_array(values[order], offsets)
        for name, values in {"keys": keys, **payloads}.items()
    }
    return {"bucket": bucket_ids[starts], **packed}


def _bucket_order(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    bucket_ids = keys.view(np.int64) % BUCKET_PRIME % buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable")
    return order, bucket_ids[order]


def _distinct_keys(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_starts(keys)]


def _sort_documents(documents: pa.Table) -> pa.Table:
    """Sort documents so positions are stable across passes and retries, since shuffle order is non-deterministic."""
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_texts(documents: pa.Table) -> pa.Array:
    return documents["text"].combine_chunks()


def _with_sender_shard(columns: Columns, documents: pa.Table) -> pa.Table:
    table = pa.table(dict(columns))
    return table.append_column("sender", pa.repeat(documents["shard"][0], len(table)))
