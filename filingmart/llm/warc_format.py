"""WARC (ISO 28500) record serialization, and a fault-tolerant reader that recovers from corrupt data.

A *unit* is one gzip member or one uncompressed record. When a unit fails validation, the reader resynchronizes by
scanning from its second byte for the next gzip signature or version line that starts a valid unit. The skipped bytes
are reported as a corrupt range. The content of a valid gzip member is scanned in the same way, so one bad record does
not affect the others. A large member is decompressed once to verify its checksum and again as it is streamed, so the
size limit applies to records, not to members.
"""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

MAX_UNIT_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
_UNIT_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE_PATTERN.pattern
)
_MAX_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*(.*)", re.DOTALL)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 14
_PART_BYTES = 1 << 16
_BUFFER_BYTES = 1 << 20


class Record(NamedTuple):
    """A validated record with the byte range of its unit. Header field names are lowercased."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class CorruptRange(NamedTuple):
    """A byte range that contains no valid record. ``reason`` is the first validation failure in the range.

    In a gzip member that also has valid records, ``offset`` and ``length`` locate the member, and ``inner_offset`` and
    ``inner_length`` locate the skipped bytes within its decompressed content.
    """

    offset: int
    length: int
    reason: str
    inner_offset: int | None = None
    inner_length: int | None = None


class _CorruptDataError(Exception):
    """Raised when validation fails. The message is the reason code."""


def format_record(
    fields: Mapping[str, str], block: bytes, compressed: bool = True
) -> bytes:
    """Serialize a record, adding its length and block digest. If ``compressed``, wrap it in its own gzip member."""
    integrity = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(f"{name}: {value}" for name, value in {**fields, **integrity}.items()),
        ]
    )
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        zlib.compress(record, zlib.Z_BEST_SPEED, _GZIP_WBITS) if compressed else record
    )


def extract_payload(record: Record) -> bytes:
    """Return the record's content block with any HTTP header removed."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def read_archive(
    file: pa.NativeFile, max_unit_bytes: int = MAX_UNIT_BYTES
) -> Iterator[Record | CorruptRange]:
    """Stream an archive's records and corrupt ranges in file order. Together they cover every byte of the file."""
    return _scan_units(_BufferedReader(file), _read_unit, max_unit_bytes)


class _BufferedReader:
    """A buffered random-access reader."""

    def __init__(self, file: "pa.NativeFile | _LargeMember"):
        self.size = file.size()
        self._file = file
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self.size)
        if offset < end and not self._start <= offset < end <= self._start + len(
            self._buffer
        ):
            self._start, self._buffer = offset, self._file.read_at(
                max(end - offset, _BUFFER_BYTES), offset
            )
        return (
            self._buffer[offset - self._start : end - self._start]
            if offset < end
            else b""
        )


class _StreamingMemberReader:
    """A reader that decompresses a validated gzip member on demand.

    Resynchronizing after a bad record seeks back to the start of that record. Such reads resume from a checkpoint of
    the decompressor state, and enough checkpoints are retained to span a record of ``max_bytes``.
    """

    def __init__(self, source: _BufferedReader, offset: int, size: int, max_bytes: int):
        self._source, self._size = source, size
        self._beginning = 0, offset, zlib.decompressobj(_GZIP_WBITS)
        self._states = deque(
            [self._beginning], (max_bytes + _MAX_HEADER_BYTES) // _BUFFER_BYTES + 4
        )

    def size(self) -> int:
        return self._size

    def read_at(self, n_bytes: int, start: int) -> bytes:
        checkpoints = (state for state in reversed(self._states) if state[0] <= start)
        position, offset, saved_decompressor = next(checkpoints, self._beginning)
        decompressor = saved_decompressor.copy()
        parts = []
        end = min(start + n_bytes, self._size)
        while position < end:
            part, offset = _decompress_part(decompressor, self._source, offset)
            parts.append(part[max(start - position, 0) : end - position])
            position += len(part)
            if position >= self._states[-1][0] + _BUFFER_BYTES:
                self._states.append((position, offset, decompressor.copy()))
        return b"".join(parts)


def _scan_units(
    source: _BufferedReader,
    read_fn: Callable[..., Iterable[Record | CorruptRange]],
    max_bytes: int,
) -> Iterator[Record | CorruptRange]:
    """Read successive units with ``read_fn``, merging consecutive failures into a single corrupt range."""
    offset, corrupt_range = 0, None
    while offset < source.size:
        try:
            entries = read_fn(source, offset, max_bytes)
        except _CorruptDataError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, 0, str(error))
            offset = _find_next_unit_start(source, offset + 1)
            continue
        if corrupt_range:
            yield corrupt_range._replace(length=offset - corrupt_range.offset)
        for entry in entries:
            yield entry
        offset = offset + entry.length
        corrupt_range = None
    if corrupt_range:
        yield corrupt_range._replace(length=source.size - corrupt_range.offset)


def _find_next_unit_start(source: _BufferedReader, offset: int) -> int:
    """Return the offset of the next gzip signature or version line, or the file size if there is none."""
    for start in range(offset, source.size, _CHUNK_BYTES):
        if match := _UNIT_START_PATTERN.search(
            source.read(start, _CHUNK_BYTES + _MAX_START_MARKER_BYTES)
        ):
            return start + match.start()
    return source.size


def _read_unit(
    source: _BufferedReader, offset: int, max_bytes: int
) -> Iterable[Record | CorruptRange]:
    """Return the entries of the unit at ``offset``, each with the unit's byte range. At least one is a valid record."""
    if source.read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
        return _read_record(source, offset, max_bytes)
    content, end = _decompress_member(source, offset, max_bytes)
    entries = _scan_units(content, _read_record, max_bytes)
    # Corrupt ranges are never adjacent, so the first record, if any, is among the first two entries.
    head = list(islice(entries, 2))
    if not any(isinstance(entry, Record) for entry in head):
        raise _CorruptDataError(head[0].reason if head else "no_version_line")
    return (
        _with_member_range(entry, offset, end - offset)
        for entry in chain(iter(head), entries)
    )


def _with_member_range(
    entry: Record | CorruptRange, offset: int, length: int
) -> Record | CorruptRange:
    if isinstance(entry, CorruptRange):
        return CorruptRange(offset, length, entry.reason, entry.offset, entry.length)
    return entry._replace(offset=offset, length=length)


def _decompress_member(
    source: _BufferedReader, offset: int, max_bytes: int
) -> tuple[_BufferedReader, int]:
    """Verify the CRC and length of the gzip member at ``offset``. Return a content reader and the end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    size = 0
    end = offset
    while not decompressor.eof:
        part, end = _decompress_part(decompressor, source, end)
        size += len(part)
        if size <= _BUFFER_BYTES:
            parts.append(part)
    content = (
        pa.BufferReader(b"".join(parts))
        if size <= _BUFFER_BYTES
        else _StreamingMemberReader(source, offset, size, max_bytes)
    )
    return _BufferedReader(content), end


def _decompress_part(
    decompressor: "zlib._Decompress", source: _BufferedReader, offset: int
) -> tuple[bytes, int]:
    """Decompress from ``offset`` and return up to ``_PART_BYTES`` of output and the next unconsumed input offset."""
    if not (chunk := source.read(offset, _CHUNK_BYTES)):
        raise _CorruptDataError("truncated")
    try:
        part = decompressor.decompress(chunk, _PART_BYTES)
    except zlib.error:
        raise _CorruptDataError("bad_gzip") from None
    return part, offset + len(chunk) - len(
        decompressor.unused_data if decompressor.eof else decompressor.unconsumed_tail
    )


def _read_record(source: _BufferedReader, offset: int, max_bytes: int) -> list[Record]:
    header = _read_header(source, offset)
    fields = _parse_fields(header)
    start = offset + len(header) + len(_BLANK_LINE)
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > source.size:
        raise _CorruptDataError("truncated")
    if length > max_bytes:
        raise _CorruptDataError("too_large")
    block = source.read(start, length)
    if source.read(start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptDataError("bad_length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptDataError("bad_digest")
    return [Record(offset, end - offset, fields, block)]


def _read_header(source: _BufferedReader, offset: int) -> bytes:
    if not _VERSION_LINE_PATTERN.match(source.read(offset, _MAX_START_MARKER_BYTES)):
        raise _CorruptDataError("no_version_line")
    read_size = 1 << 10
    while (end := (data := source.read(offset, read_size)).find(_BLANK_LINE)) < 0:
        if len(data) < read_size or read_size >= _MAX_HEADER_BYTES:
            raise _CorruptDataError(
                "truncated" if len(data) < read_size else "bad_header"
            )
        read_size *= 4
    return data[:end]


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse and validate header fields. A second version line means a truncated header ran into the next record."""
    lines = re.split(r"\r\n(?![ \t])", header.decode(errors="replace"))[1:]
    matches = [_HEADER_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches) or _VERSION_LINE_PATTERN.search(header, 1):
        raise _CorruptDataError("bad_header")
    fields = {
        match[1].lower(): match[2].replace("\r\n", "").rstrip(" \t")
        for match in matches
    }
    if not all(map(fields.get, _MANDATORY_FIELDS)) or not re.fullmatch(
        "[0-9]{1,19}", fields["content-length"]
    ):
        raise _CorruptDataError("bad_header")
    return fields


def _digest_matches(expected_digest: str, block: bytes) -> bool:
    """Check ``block`` against a hex or Base32 digest. A missing digest or an unsupported algorithm always passes."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
