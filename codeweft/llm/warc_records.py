"""Serialise WARC (ISO 28500) records, and recover them from possibly corrupt archives."""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, islice, takewhile
from typing import BinaryIO, NamedTuple

LINE_END = b"\r\n"
RECORD_END = LINE_END * 2
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_OR_MEMBER_START = re.compile(_VERSION_LINE.pattern + b"|" + _GZIP_MAGIC)
_MAX_START_MARKER_BYTES = 11
_HEADER_FIELD = re.compile(r"([!-9;-~]+):([^\r\n]*)")
_PARTIAL_HEADER = re.compile(rb"(?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)*+[^\r\n]*+\r?")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_CHUNK_BYTES = 4 << 10
_WINDOW_BYTES = 1 << 20
# Larger records are loaded into memory only if their terminator matches their Content-Length.
_TRUSTED_BYTES = 16 << 20


class Span(NamedTuple):
    """A byte range of an archive: either a valid record, or a corrupt gap with its ``reason``.

    For spans inside a gzip member, ``start`` and ``end`` are the member's offsets, and ``inner``
    holds the span's own offsets in the decompressed data.
    """

    start: int
    end: int
    fields: Mapping[str, str] = {}
    payload: bytes | None = None
    reason: str | None = None
    inner: tuple[int | None, int | None] = (None, None)


class _CorruptRecordError(Exception):
    """Raised when validation fails. The only argument is the reason code."""


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a block as a WARC record with its digest, length and non-null ``fields``."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**fields, **computed_fields}.items()
        if value is not None
    )
    return "\r\n".join(["WARC/1.1", *lines]).encode() + RECORD_END + block + RECORD_END


def recover_records(stream: BinaryIO, size: int) -> Iterator[Span]:
    """Read a seekable archive of gzip members, plain records or both, tolerating corruption.

    After a validation failure the scan resumes at the next byte, since a corrupt length cannot be
    used to locate the next record. Everything up to the next valid record or member is reported as
    one gap. If the gap begins with a truncated multi-record member, the records before the
    truncation are yielded after the gap, with the gap's offsets.
    """
    return _scan_spans(_BufferedWindow(stream, size), _RECORD_OR_MEMBER_START)


class _BufferedWindow:
    """Random-access reader that buffers only the most recently requested region of a stream."""

    def __init__(self, stream: BinaryIO | None, size: int, buffer: bytes = b""):
        self.size = size
        self._stream = stream
        self._first = 0
        self._held = buffer

    def read(self, start: int, count: int) -> bytes:
        count = min(count, self.size - start)
        offset = start - self._first
        if not 0 <= offset <= len(self._held):
            self._stream.seek(start)
            self._first, self._held, offset = start, b"", 0
        if (missing_bytes := offset + count - len(self._held)) > 0:
            remaining_bytes = self.size - self._first - len(self._held)
            chunk = self._stream.read(
                min(max(missing_bytes, _WINDOW_BYTES), remaining_bytes)
            )
            self._first, self._held, offset = start, self._held[offset:] + chunk, 0
        return self._held[offset : offset + count]

    def find(self, pattern: re.Pattern, start: int) -> int:
        for position in range(start, self.size, _READ_CHUNK_BYTES):
            if match := pattern.search(
                self.read(position, _READ_CHUNK_BYTES + _MAX_START_MARKER_BYTES)
            ):
                return position + match.start()
        return self.size


class _WindowSlice:
    """File-like view of bytes ``start`` to ``end`` of a window."""

    def __init__(self, window: _BufferedWindow, start: int, end: int):
        self._window = window
        self._start = start
        self._at = start
        self._end = end

    def seek(self, offset: int) -> None:
        self._at = self._start + offset

    def read(self, count: int) -> bytes:
        data = self._window.read(self._at, min(count, self._end - self._at))
        self._at += len(data)
        return data


def _scan_spans(window: _BufferedWindow, start_pattern: re.Pattern) -> Iterator[Span]:
    position, gap = 0, None
    while position < window.size:
        try:
            is_member = (
                start_pattern is _RECORD_OR_MEMBER_START
                and window.read(position, 3) == _GZIP_MAGIC
            )
            spans, end = (
                _read_gzip_member(window, position)
                if is_member
                else _read_record(window, position)
            )
        except _CorruptRecordError as error:
            gap = gap or Span(position, window.size, reason=str(error))
            position = window.find(start_pattern, position + 1)
            continue
        if gap:
            yield from _recover_truncated_member(
                window, gap._replace(end=position), start_pattern
            )
        yield from spans
        position, gap = end, None
    if gap:
        yield from _recover_truncated_member(window, gap, start_pattern)


def _recover_truncated_member(
    window: _BufferedWindow, gap: Span, start_pattern: re.Pattern
) -> Iterator[Span]:
    """Yield a gap and, if it is a truncated multi-record gzip member, its leading valid records.

    Nothing is recovered from a member with a bad checksum, since no digest covers the headers.
    """
    yield gap
    if start_pattern is not _RECORD_OR_MEMBER_START:
        return
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    compressed = _WindowSlice(window, *gap[:2])
    size = 0
    try:
        while not decompressor.eof and (chunk := compressed.read(_READ_CHUNK_BYTES)):
            size += len(decompressor.decompress(chunk))
    except zlib.error:
        return
    compressed.seek(0)
    decompressed = _BufferedWindow(gzip.GzipFile(fileobj=compressed), size)
    for record in takewhile(
        lambda span: not span.reason, _scan_spans(decompressed, _VERSION_LINE)
    ):
        if record.start or _VERSION_LINE.match(
            decompressed.read(record.end, _MAX_START_MARKER_BYTES)
        ):
            yield record._replace(start=gap.start, end=gap.end, inner=record[:2])


def _read_gzip_member(
    window: _BufferedWindow, start: int
) -> tuple[Iterable[Span], int]:
    """Verify a member's CRC before returning its records. Large members are decompressed twice."""
    decompressor, chunks, size, end = zlib.decompressobj(_GZIP_WBITS), [], 0, start
    while not decompressor.eof:
        if not (compressed := window.read(end, _READ_CHUNK_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunks.append(decompressor.decompress(compressed))
        except zlib.error:
            raise _CorruptRecordError("bad_member") from None
        size, end = size + len(chunks[-1]), end + len(compressed) - len(
            decompressor.unused_data
        )
        if size > _TRUSTED_BYTES:
            chunks.clear()

    stream = (
        gzip.GzipFile(fileobj=_WindowSlice(window, start, end))
        if size > _TRUSTED_BYTES
        else None
    )
    spans = _scan_spans(_BufferedWindow(stream, size, b"".join(chunks)), _VERSION_LINE)
    first_spans = list(islice(spans, 2))
    if len(first_spans) == 1 and first_spans[0].reason:
        raise _CorruptRecordError(first_spans[0].reason)
    return (
        span._replace(start=start, end=end, inner=span[:2])
        for span in chain(first_spans, spans)
    ), end


def _read_record(window: _BufferedWindow, start: int) -> tuple[Iterable[Span], int]:
    fields, block_start = _parse_header(window, start)
    length = int(fields["content-length"])
    end = block_start + length + len(RECORD_END)
    if end > window.size:
        raise _CorruptRecordError("truncated")
    if length > _TRUSTED_BYTES and window.read(block_start + length, 4) != RECORD_END:
        raise _CorruptRecordError("bad_length")
    if not (terminated_block := window.read(block_start, end - block_start)).endswith(
        RECORD_END
    ):
        raise _CorruptRecordError("bad_length")

    block = payload = terminated_block[:length]
    if fields.get("content-type", "").lower().startswith("application/http"):
        separator = re.search(rb"\n\r?\n", block)
        payload = block[separator.end() :] if separator else b""
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif "warc-payload-digest" in fields and has_full_payload:
        _verify_digest(fields["warc-payload-digest"], payload)
    return [Span(start, end, fields, payload)], end


def _parse_header(window: _BufferedWindow, start: int) -> tuple[dict[str, str], int]:
    """Return a record's header fields, keyed by lower-case name, and the offset of its block."""
    buffer = window.read(start, _READ_CHUNK_BYTES)
    if not (version := _VERSION_LINE.match(buffer)):
        raise _CorruptRecordError("no_version_line")
    while (end := buffer.find(RECORD_END)) < 0:
        if start + len(buffer) == window.size:
            raise _CorruptRecordError("truncated")
        if len(buffer) >= _TRUSTED_BYTES or not _PARTIAL_HEADER.fullmatch(
            buffer, version.end()
        ):
            raise _CorruptRecordError("bad_header")
        buffer = window.read(start, 4 * len(buffer))

    unfolded = re.sub(
        r"\r\n[ \t]+", " ", buffer[version.end() : end].decode(errors="replace")
    )
    matches = [_HEADER_FIELD.fullmatch(line) for line in unfolded.split("\r\n")]
    fields = {match[1].lower(): match[2].strip(" \t") for match in matches if match}
    # A truncated header runs into the next record's header, which shows up as a duplicate field.
    names = [match[1].lower() for match in matches if match]
    is_valid = all(matches) and all(names.count(name) == 1 for name in _REQUIRED_FIELDS)
    if not is_valid or not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("bad_header")
    return fields, start + end + len(RECORD_END)


def _verify_digest(labelled_digest: str, data: bytes) -> None:
    """Verify a base32 or hex digest. Digests with an unknown algorithm are skipped."""
    algorithm, _, expected = labelled_digest.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("bad_digest")
