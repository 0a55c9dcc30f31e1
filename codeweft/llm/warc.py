"""Write pages as WARC archives and read them back, recovering from corruption.

Archives are written and committed by Spark's own writer, so task retries leave no duplicates.
Identical payloads are detected by digest alone. Archives are not split for reading, because a
payload can itself look like a record and only a sequential scan from the start can tell them apart.
"""

import gzip
import uuid
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from codeweft.functions.times import current_time
from codeweft.llm.warc_records import (
    RECORD_END,
    Span,
    base32_sha1,
    serialise_record,
    recover_records,
)
from codeweft.operators.joins import skewed_join
from codeweft.storage.location import Location
from codeweft.storage.scratch import materialize, scratch_scope
from codeweft.storage.tables import write_json_version

# WARC 1.1 profile URI for a revisit record that refers to a payload with an identical digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_CHUNK_BYTES = 1 << 20

_LOCATION_FIELDS = {
    "archive": pa.string(),
    **dict.fromkeys(("start", "end", "inner_start", "inner_end"), pa.int64()),
}
_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "captured_at": "warc-date",
    "url": "warc-target-uri",
    "refers_to_id": "warc-refers-to",
}
_RECORD_FIELDS = {
    **dict.fromkeys(_HEADER_BY_COLUMN, pa.string()),
    "page_id": pa.int64(),
    "payload_digest": pa.string(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
    "is_salvaged": pa.bool_(),
}
_SPANS_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        **_RECORD_FIELDS,
        "page_id": pa.string(),
        "reason": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """The valid ``records`` read from archives and the quarantined corrupt byte ranges (``gaps``)."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    compress: bool = True,
    archive_bytes: int = 128 << 20,
    captured_at: str | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the largest id, then
    the largest URL, becomes the response record and the others become revisit records. Files roll
    over at about ``archive_bytes``. With ``compress``, each record is a separate gzip member.

    A null ``html`` becomes an empty payload, a null id ranks lowest and stays null, and a null or
    empty URL becomes ``PLACEHOLDER_URL``. Characters not allowed in a URL are percent-encoded. Rows
    that match on all three columns produce identical records, and other columns are ignored. Each
    page must fit in a Python worker's memory. Empty input produces a folder with no records.
    """
    spark = pages.sparkSession
    output = Location(pages.sparkSession, folder)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("page_id"), "url").alias("page"),
        # SHA-1 collision attacks are practical, so a second, independent hash must also match.
        F.struct(
            F.unhex(F.sha1(payload)).alias("sha1"),
            F.xxhash64(payload).alias("check"),
            F.length(payload).alias("size"),
        ).alias("content"),
        payload.alias("payload"),
    )
    line_sep = b"\0" if compress else RECORD_END
    chunk_bytes = min(_CHUNK_BYTES, archive_bytes)
    serialise = partial(
        _serialise_chunks, captured_at or current_time(), compress, chunk_bytes
    )
    with scratch_scope(spark):
        revisits = materialize(
            _find_revisits(hashed_pages.drop("payload"), revisit_from_bytes)
        )
        revisit_keys = revisits.select("page", "content").hint("shuffle_hash")
        responses = skewed_join(
            hashed_pages, revisit_keys, ["page", "content"], "left_anti"
        )
        records = responses.unionByName(revisits, allowMissingColumns=True)
        # The text writer passes bytes through but always appends a line separator. Each chunk
        # therefore omits its trailing bytes, which the writer adds back as the separator.
        chunks = records.mapInArrow(serialise, "parcel binary")
        chunks.select(F.col("parcel").cast("string")).write.options(
            maxRecordsPerFile=archive_bytes // chunk_bytes, compression="none"
        ).text(output.path, lineSep=line_sep.decode())
    for name in output.names():
        if name.startswith("part-"):
            suffix = ".warc.gz" if compress else ".warc"
            (output / name).move_to(output / (name.removesuffix(".txt") + suffix))


def _find_revisits(hashed_pages: DataFrame, min_bytes: int) -> DataFrame:
    candidates = materialize(hashed_pages.where(F.col("content.size") >= min_bytes))
    originals = candidates.groupBy("content").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    duplicated_content = originals.where("copies > 1").drop("copies")
    return skewed_join(candidates, duplicated_content, ["content"]).where(
        "page != original"
    )


def _serialise_chunks(
    captured_at: str,
    compress: bool,
    parcel_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialise_page(captured_at, **row)
        for batch in batches
        for row in batch.to_pylist()
    )
    if compress:
        records = (
            gzip.compress(record, compresslevel=6, mtime=0) for record in records
        )
    for chunk in map(b"".join, _chunk_by_size(records, len, parcel_bytes)):
        if not compress:
            chunk = chunk.removesuffix(RECORD_END)
        else:
            # A gzip member ends with the high byte of its uncompressed size, which is zero below 16 MB.
            chunk = (chunk + gzip.compress(b"", mtime=0) if chunk[-1] else chunk)[:-1]
        yield pa.record_batch({"parcel": pa.array([chunk], pa.binary())})


def _serialise_page(
    captured_at: str,
    page: dict,
    content: dict,
    payload: bytes | None,
    original: dict | None,
) -> bytes:
    digest = b32encode(content["sha1"]).decode()

    def build_id_and_uri(page_id: int | None, url: str | None) -> tuple[str, str]:
        record_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, ascii((page_id, url, digest, captured_at))
        )
        return f"<{record_uuid.urn}>", quote(url or PLACEHOLDER_URL, _URL_SAFE_CHARS)

    headers = {
        "WARC-Type": "revisit" if original else "response",
        **dict(zip(("WARC-Record-ID", "WARC-Target-URI"), build_id_and_uri(**page))),
        "WARC-Date": captured_at,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= zip(
            ("WARC-Refers-To", "WARC-Refers-To-Target-URI"),
            build_id_and_uri(**original),
        )
        headers |= {"WARC-Refers-To-Date": captured_at, "WARC-Profile": REVISIT_PROFILE}
    return serialise_record(
        headers, _HTTP_HEADER_TEMPLATE % content["size"] + (payload or b"")
    )


def _chunk_by_size[T](
    items: Iterable[T], size: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        if (chunk_size := chunk_size + size(item)) >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def read_archives(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    quarantine: str | None = None,
) -> ArchiveReadResult:
    """Read all files under a folder recursively, recovering records that follow corrupt data.

    A record is valid if its gzip member, header, length and digest all pass validation. Each row
    has the record's offsets in its ``archive``, its main header fields, and its payload's size and
    unprefixed base32 SHA-1; a revisit record reports its declared digest. ``is_salvaged`` is true
    if a gap occurs earlier in the archive, in which case the record may have been part of the
    corrupt record's payload. Payloads are returned as stored, without their HTTP header.

    Each gap has its offsets and the ``reason`` for the first failed check. Together, records and
    gaps cover every byte except those of empty gzip members. If ``quarantine`` is set, gaps are
    also written there as JSON Lines. Empty files and folders produce no rows. A file that was
    compressed as a single member and then truncated, for example by an interrupted download, is
    reported as a gap but still yields the records before the truncation point.

    Archives are streamed through a small buffer if Arrow supports their file system. Otherwise,
    Spark loads each archive into memory in full.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(Location(spark, folder).pattern)
    first_file = files.select("path").first()
    can_stream = first_file is None or _open_file_system(first_file.path) is not None
    files = files.select("path", *([] if can_stream else ["content"]))
    scanned = files.mapInArrow(
        partial(_scan_archives, with_payloads), from_arrow_schema(_SPANS_SCHEMA)
    )
    spans = materialize(
        scanned.withColumn("page_id", F.col("page_id").try_cast("long"))
    )
    gaps = spans.where("reason IS NOT NULL").select(*_LOCATION_FIELDS, "reason")
    return ArchiveReadResult(
        records=spans.where("reason IS NULL").select(
            *_LOCATION_FIELDS, *_RECORD_FIELDS
        ),
        gaps=gaps if quarantine is None else write_json_version(gaps, quarantine),
    )


def _open_file_system(path: str) -> tuple[fs.FileSystem, str] | None:
    try:
        return fs.FileSystem.from_uri(quote(path, "/:@"))
    except (pa.ArrowException, OSError, ValueError):
        return None


def _scan_archives(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(len(batch))
    )
    rows = (row for file in files for row in _read_archive_rows(file, with_payloads))
    for chunk in _chunk_by_size(
        rows, lambda row: 512 + len(row.get("payload") or b""), 4 * _CHUNK_BYTES
    ):
        yield pa.RecordBatch.from_pylist(chunk, _SPANS_SCHEMA)


def _read_archive_rows(file: pa.RecordBatch, with_payloads: bool) -> Iterator[dict]:
    path, is_salvaged = file["path"][0].as_py(), False
    if "content" in file.schema.names:
        stream = pa.BufferReader(file["content"][0].as_buffer())
    else:
        file_system, fs_path = _open_file_system(path)
        stream = file_system.open_input_file(fs_path)
    with stream:
        for span in recover_records(stream, stream.size()):
            location = dict(
                zip(_LOCATION_FIELDS, (path, span.start, span.end, *span.inner))
            )
            if span.reason:
                is_salvaged = True
                yield location | {"reason": span.reason}
            else:
                yield location | _span_to_row(span, with_payloads) | {
                    "is_salvaged": is_salvaged
                }


def _span_to_row(span: Span, with_payloads: bool) -> dict:
    row = {
        column: span.fields.get(header) for column, header in _HEADER_BY_COLUMN.items()
    }
    row["page_id"] = span.fields.get("page-id")
    if row["record_type"] == "revisit":
        declared_digest = span.fields.get("warc-payload-digest", "").rpartition(":")[2]
        return row | {"payload_digest": declared_digest.upper() or None}
    return row | {
        "payload_digest": base32_sha1(span.payload),
        "payload_bytes": len(span.payload),
        "payload": span.payload if with_payloads else None,
    }


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get ``payload_bytes`` and the page id as ``refers_to``.

    Both are null if the response is missing from ``records``, for example because it was corrupt.
    """
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("refers_to_id")).agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = records.where(is_revisit).drop("payload_bytes")
    resolved = skewed_join(revisits, originals, ["refers_to_id"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)
