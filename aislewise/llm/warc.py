"""Write web pages to WARC archives and read the archives back as complete records.

A long response is stored as a first segment plus continuation records, which may span multiple files. The reader
shuffles only these segments: it groups them by the id of the first segment, sorts them by segment number, validates the
total length and then decodes the chunked transfer encoding. I/O goes through Spark, on any file system it supports.
"""

from __future__ import annotations

import posixpath
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.functions.sql import quoted
from aislewise.llm.arrays import CHUNK_BYTES, slice_by_size, split_batches
from aislewise.llm.warc_format import (
    RESPONSE_HEAD,
    WarcRecord,
    build_chunked_response,
    serialise_gzip_record,
    parse_records,
    extract_response_payload,
)
from aislewise.operators.joins import lookup_join
from aislewise.sources.storage import ScratchSpace, SharedPath, publish, snapshot

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
# Each parsed row is either a complete record or a segment.
PARSED_SCHEMA = pa.unify_schemas([RECORD_SCHEMA, SEGMENT_SCHEMA])
# Spark caps output files by row count, so records are written in bundles of roughly equal size.
BUNDLES_PER_FILE = 256

# A gzip member ends with its uncompressed size in little-endian order, so its last byte is zero below 16 MiB.
EMPTY_GZIP_MEMBER = zlib.compress(b"", wbits=31)


@dataclass(frozen=True)
class ArchiveConfig:
    """Size limits: roughly ``file_bytes`` per file and ``segment_bytes`` per block, which bounds reader memory.

    Only payloads of at least ``min_revisit_bytes`` are deduplicated; shorter ones cost less to store than a reference.
    """

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 4 << 10
    file_bytes: int = 64 << 20
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame, path: str, archiving: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a directory.

    Among pages with identical payloads, the one with the lowest id becomes the response and the rest become revisits.
    Null ids sort last, ties on id are broken by URL, and duplicate rows also become revisits. Null html is written as
    an empty payload; a null id or URL is omitted from the header. Characters that are invalid in a URL are
    percent-encoded. Empty input produces a directory that reads back as zero records. Very long pages are segmented
    rather than truncated, and extra columns are ignored regardless of name.
    """
    spark = pages.sparkSession
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    serialise = partial(_serialise_bundles, archiving, uuid.uuid4(), date)

    def write(directory: str) -> None:
        with ScratchSpace(spark) as scratch:
            bundles = _build_captures(
                pages, archiving.min_revisit_bytes, scratch
            ).mapInArrow(serialise, "bundle binary")
            # The text writer copies bytes verbatim, and its line separator restores each bundle's stripped NUL byte.
            lines = bundles.select(F.col("bundle").cast("string"))
            lines.write.options(
                lineSep="\0", maxRecordsPerFile=BUNDLES_PER_FILE, compression="none"
            ).text(directory)
        _rename_archives(spark, directory)

    publish(spark, path, write)


def read_archives(
    spark: SparkSession,
    path: str,
    transform_payload: Callable[[DataFrame], DataFrame] = lambda records: records,
) -> DataFrame:
    """Read a directory of archives as ``(record_id, record_type, page_id, url, refers_to, payload, problem)`` rows.

    Each row is a complete record. The payload is the body for HTTP messages and the content block otherwise. It is
    null for revisits, where ``refers_to`` identifies the original, and for corrupt records, where ``problem`` is
    ``truncated``, ``missing segment``, ``wrong total length`` or ``broken framing``. Segments are deduplicated.

    Each task loads a raw file into memory and decodes it record by record. Files are parsed once and the result is
    materialised. To keep it small, ``transform_payload`` may replace the payload with derived values, row by row; it
    must pass all other columns through.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("content")
    )
    parsed = snapshot(
        transform_payload(
            files.mapInArrow(_parse_files, from_arrow_schema(PARSED_SCHEMA))
        )
    )
    segments = parsed.where("origin is not null").select(*SEGMENT_SCHEMA.names)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    reassembled = transform_payload(
        sorted_segments.mapInArrow(
            _reassemble_records, from_arrow_schema(RECORD_SCHEMA)
        )
    )
    return (
        parsed.where("origin is null")
        .drop(*SEGMENT_SCHEMA.names)
        .unionByName(reassembled)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original record, and add that record's page id as ``original_page_id``.

    ``columns`` are the payload or columns derived from it, and are null if the original is missing. ``records`` is
    scanned several times, so it should be materialised first.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop(*columns)
    originals = records.selectExpr(
        "record_id as refers_to", "page_id as original_page_id", *map(quoted, columns)
    )
    referenced = originals.join(
        revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    resolved = lookup_join(
        revisits,
        snapshot(referenced.dropDuplicates(["refers_to"])),
        "refers_to",
        "left",
    )
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _build_captures(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(page_id, url, digest, payload)`` for each page, with a null payload for revisits.

    Duplicates are detected by digest, which avoids shuffling a copy of the payload for every page that shares it.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("bigint")
    url = F.col("url").cast("string")
    page = F.struct(
        F.isnull(page_id).alias("unnamed"), page_id.alias("page_id"), url.alias("url")
    )
    rows = pages.select(
        page.alias("page"),
        F.sha2(payload, 256).alias("digest"),
        payload.alias("payload"),
    )
    page_counts = scratch.snapshot(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", "page")
        .count()
    )
    digest_groups = page_counts.groupBy("digest").agg(
        F.min("page").alias("first"), F.sum("count").alias("pages")
    )
    duplicate_digests = scratch.snapshot(digest_groups.where("pages > 1").drop("pages"))

    standalone_pages = lookup_join(rows, duplicate_digests, "digest", "left_anti")
    originals = (
        lookup_join(rows, duplicate_digests, "digest")
        .where("page = first")
        .dropDuplicates(["digest"])
    )
    revisits = lookup_join(page_counts, duplicate_digests, "digest").selectExpr(
        "page",
        "digest",
        "binary(null) as payload",
        "explode(array_repeat(true, int(count) - int(page = first)))",
    )
    columns = ("page.page_id", "page.url", "digest", "payload")
    return (
        standalone_pages.select(*columns)
        .union(originals.select(*columns))
        .union(revisits.select(*columns))
    )


def _serialise_bundles(
    archiving: ArchiveConfig,
    archive_id: uuid.UUID,
    date: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise captures into bundles of gzipped records, stripping the trailing NUL byte from each bundle."""
    for batch in split_batches(batches, "payload"):
        records = (
            record
            for row in batch.to_pylist()
            for record in _capture_to_records(row, archiving, archive_id, date)
        )
        members = [serialise_gzip_record(fields, block) for fields, block in records]
        bundle_slices = slice_by_size(
            list(map(len, members)), archiving.file_bytes // BUNDLES_PER_FILE
        )
        bundles = (b"".join(members[bundle_slice]) for bundle_slice in bundle_slices)
        lines = [
            (bundle + EMPTY_GZIP_MEMBER if bundle[-1] else bundle)[:-1]
            for bundle in bundles
        ]
        yield pa.record_batch({"bundle": pa.array(lines, pa.binary())})


def _rename_archives(spark: SparkSession, directory: str) -> None:
    """Rename committed files to ``*.warc.gz`` on the executors, falling back to Spark's own client on the driver.

    A retried task skips the files it has already renamed.
    """

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = [path for batch in batches for path in batch["path"].to_pylist()]
        yield pa.record_batch({"path": pa.array(_try_rename_files(paths), pa.string())})

    output_files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.txt", ignoreMissingFiles=True
    ).select("path")
    for path in (
        output_files.mapInArrow(rename_files, "path string")
        .toArrow()["path"]
        .to_pylist()
    ):
        SharedPath(spark, path).move_to(_archive_name(path))


def _try_rename_files(paths: list[str]) -> list[str]:
    """Rename files in one directory through Arrow until the first failure, and return the paths not renamed."""
    for num_renamed, path in enumerate(paths):
        try:
            if not num_renamed:
                fs, directory = FileSystem.from_uri(
                    quote(posixpath.dirname(path), ":/@")
                )
            source = posixpath.join(directory, posixpath.basename(path))
            fs.move(source, _archive_name(source))
        except (OSError, pa.ArrowException):
            return paths[num_renamed:]
    return []


def _archive_name(path: str) -> str:
    return f"{path.removesuffix('.txt')}.warc.gz"


def _capture_to_records(
    capture: dict[str, Any], archiving: ArchiveConfig, archive_id: uuid.UUID, date: str
) -> Iterator[tuple[dict[str, object], bytes]]:
    url, payload = capture["url"], capture["payload"]
    # Derive the original response's id from the payload digest so that revisits can reference it from any task.
    original_id = f"<{uuid.uuid5(archive_id, capture['digest']).urn}>"

    def build_header(record_type: str) -> dict[str, object]:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
            "WARC-Date": date,
            "WARC-Target-URI": url and quote(url, string.punctuation),
        }

    page_fields = {
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if payload is None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield build_header("revisit") | page_fields | {
            "WARC-Profile": profile,
            "WARC-Refers-To": original_id,
        }, RESPONSE_HEAD
        return

    message = build_chunked_response(payload, archiving.chunk_bytes)
    segment_bytes = archiving.segment_bytes
    first_header = (
        build_header("response")
        | page_fields
        | {"WARC-Segment-Number": 1 if len(message) > segment_bytes else None}
    )
    if len(payload) >= archiving.min_revisit_bytes:
        first_header["WARC-Record-ID"] = original_id
    yield first_header, message[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(message), segment_bytes), 2
    ):
        segment_fields = {
            "WARC-Segment-Origin-ID": first_header["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(message) if start + segment_bytes >= len(message) else None
            ),
        }
        yield build_header("continuation") | segment_fields, message[
            start : start + segment_bytes
        ]


def _parse_files(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in files
        for content in batch["content"]
        for record in parse_records(content.as_py())
    )
    return _batch_rows(map(_record_or_segment_row, records), PARSED_SCHEMA)


def _record_or_segment_row(record: WarcRecord) -> dict[str, Any]:
    """Convert a record to a row. A valid segment needs a number and an ``origin``, the id of the first segment."""
    if not record.intact:
        return _record_to_row(record, "truncated")
    segment_number = record.number("warc-segment-number")
    origin = record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )
    if segment_number is None or not origin:
        return _record_to_row(record, None)
    return {
        "origin": origin,
        "number": segment_number,
        "fields": record.fields,
        "block": record.block,
    }


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate and merge segments sorted by origin and number, buffering one record's segments at a time."""
    groups = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("origin")
    )
    segment_maps = (
        {row["number"]: WarcRecord(dict(row["fields"]), row["block"]) for row in rows}
        for _, rows in groups
    )
    return _batch_rows(map(_merge_segments, segment_maps), RECORD_SCHEMA)


def _merge_segments(by_number: dict[int, WarcRecord]) -> dict[str, Any]:
    segments = list(by_number.values())
    first = segments[0]
    total_length = segments[-1].number("warc-segment-total-length")
    if total_length is None or list(by_number) != list(range(1, len(segments) + 1)):
        return _record_to_row(first, "missing segment")
    block = b"".join(segment.block for segment in segments)
    return _record_to_row(
        WarcRecord(first.fields, block),
        None if len(block) == total_length else "wrong total length",
    )


def _record_to_row(record: WarcRecord, error: str | None) -> dict[str, Any]:
    record_type = record.fields.get("warc-type")
    payload = None
    if not error and record_type != "revisit":
        is_http = (
            record.fields.get("content-type", "").lower().startswith("application/http")
        )
        payload = extract_response_payload(record.block) if is_http else record.block
        error = "broken framing" if payload is None else None
    return {
        "record_id": record.fields.get("warc-record-id"),
        "record_type": record_type,
        "page_id": record.number("page-id"),
        "url": record.fields.get("warc-target-uri"),
        "refers_to": record.fields.get("warc-refers-to"),
        "payload": payload,
        "problem": error,
    }


def _batch_rows(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Batch rows, flushing when their payloads and blocks reach ``CHUNK_BYTES``. Each row counts as at least 1 KiB."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += max(len(row.get("payload") or row.get("block") or b""), 1024)
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
