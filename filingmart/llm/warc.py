"""A Spark source and sink for WARC web archives, with one task per file.

Executors access files through PyArrow, so archives can be stored on any file system it supports: a shared disk, HDFS
or an object store.
"""

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, make_valid_utf8, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from filingmart.llm.warc_format import (
    MAX_UNIT_BYTES,
    CorruptRange,
    Record,
    format_record,
    extract_payload,
    read_archive,
)
from filingmart.operators.joins import lookup_join
from filingmart.runtime.scratch import materialize

ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100

# The standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BATCH_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "reason": pa.string(),
        "inner_offset": pa.int64(),
        "inner_length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveReadResult:
    """The ``entries`` read from archives: valid records (null ``reason``) and corrupt ranges (non-null ``reason``)."""

    entries: DataFrame

    @property
    def records(self) -> DataFrame:
        """The valid records, each with the size and SHA-256 of its own payload. Revisits are not resolved."""
        return self.entries.where("reason IS NULL").drop(
            "reason", "inner_offset", "inner_length"
        )

    @property
    def gaps(self) -> DataFrame:
        """The quarantine log of all skipped bytes: the ``path`` and the fields of each :class:`CorruptRange`."""
        return self.entries.where("reason IS NOT NULL").select(
            "path", *CorruptRange._fields
        )

    def captures(self) -> DataFrame:
        """Return responses and revisits, resolving each revisit to the response it references.

        A revisit gets that response's payload columns, and its page id as ``refers_to``. These columns are null if the
        response is missing.
        """
        payload_cols = [
            name for name in self.entries.columns if name.startswith("payload")
        ]
        cols = ["page_id", "url", "record_type"]
        responses = self.records.where("record_type = 'response'")
        revisits = self.records.where("record_type = 'revisit'").select(
            *cols, col("refers_to").alias("record_id")
        )
        lookup = responses.selectExpr(
            "record_id", "page_id AS refers_to", *payload_cols
        ).dropDuplicates(["record_id"])
        resolved = lookup_join(revisits, lookup, ["record_id"]).drop("record_id")
        return resolved.unionByName(
            responses.select(*cols, *payload_cols), allowMissingColumns=True
        )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    compressed: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Append a record per row (``page_id``, ``url``, ``html``) to ``output_dir`` and return each new file's ``path``.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest page id is written as a response and the others as revisits that reference it. Duplicate
    rows are all written, a row with a null id is always a response, a null URL becomes ``about:blank``, and other
    columns are ignored.

    Tasks write hidden staging files, and only files from task attempts that Spark accepted are committed by renaming.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    eligible = materialize(
        pages.where(length("payload") >= min_revisit_bytes).select("page_id", "digest")
    )
    id_ranges = eligible.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicate_digests = id_ranges.where("last > refers_to").drop("last")
    revisits = lookup_join(eligible, duplicate_digests, ["digest"], "inner").where(
        "page_id > refers_to"
    )
    records = lookup_join(
        pages, materialize(revisits.distinct()), ["page_id", "digest"]
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        units = (
            format_record(*_build_page_record(date, **row), compressed) for row in rows
        )
        return _write_staging_files(
            units, output_dir, ".warc.gz" if compressed else ".warc", archive_bytes
        )

    staged_files = materialize(
        records.mapInArrow(write_partition, "path string, records long")
    )
    return materialize(
        staged_files.mapInArrow(_rename_hidden_files, staged_files.schema)
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``input_dir``."""
    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select("path")


def read_archives(
    files: DataFrame, payloads: bool = True, max_unit_bytes: int = MAX_UNIT_BYTES
) -> ArchiveReadResult:
    """Read each distinct ``path`` once, skipping corrupt data and recovering all intact records.

    Uncompressed and gzipped records may be mixed. Each record's gzip CRC, version line, mandatory fields, length and
    block digest are validated. A record larger than ``max_unit_bytes`` is logged as a corrupt range to avoid exhausting
    task memory; the limit does not apply to a multi-record gzip member as a whole. If ``payloads`` is false, only
    payload sizes and digests are kept. An empty file or file list produces no entries.
    """
    schema = (
        _ENTRY_SCHEMA
        if payloads
        else _ENTRY_SCHEMA.remove(_ENTRY_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = _resolve_filesystem(path)
            with fs.open_input_file(fs_path) as file:
                for rows in _batch_rows(
                    _to_record_row(path, entry)
                    for entry in read_archive(file, max_unit_bytes)
                ):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = files.select("path").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return ArchiveReadResult(
        materialize(
            partitioned_paths.mapInArrow(read_partition, from_arrow_schema(schema))
        )
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow file system and path. PyArrow URIs are percent-encoded; Spark paths are not."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build a page's header fields and content block, escaping URL characters that could parse as header syntax."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]|(?<=WARC)/",
            lambda m: quote(m[0], safe=""),
            url or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    if refers_to is None:
        return fields, http_header + payload
    return (
        fields
        | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(refers_to, digest),
        },
        http_header,
    )


def _to_staging_path(path: str) -> str:
    return "/_".join(path.rsplit("/", 1))


def _write_staging_files(
    units: Iterator[bytes], output_dir: str, suffix: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Write hidden staging files, rolling over at ``limit`` bytes. Yield each file's final path and record count."""
    for first_unit in units:
        path = f"{output_dir.rstrip('/')}/pages-{uuid.uuid4().hex}{suffix}"
        fs, fs_path = _resolve_filesystem(path)
        fs.create_dir(fs_path.rsplit("/", 1)[0])
        bytes_written = n_records = 0
        with fs.open_output_stream(
            _to_staging_path(fs_path), compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            for unit in itertools.chain([first_unit], units):
                bytes_written, n_records = (
                    bytes_written + file.write(unit),
                    n_records + 1,
                )
                if bytes_written >= limit:
                    break
        yield pa.record_batch({"path": [path], "records": [n_records]})


def _rename_hidden_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename staging files to their final paths. Idempotent: a task retry skips files that were already renamed."""
    for batch in batches:
        for fs, fs_path in map(_resolve_filesystem, batch["path"].to_pylist()):
            if fs.get_file_info(fs_path).type == FileType.NotFound:
                fs.move(_to_staging_path(fs_path), fs_path)
        yield batch


def _to_record_row(path: str, entry: Record | CorruptRange) -> dict:
    if isinstance(entry, CorruptRange):
        return {"path": path, **entry._asdict()}
    payload = extract_payload(entry)
    return {
        "path": path,
        "offset": entry.offset,
        "length": entry.length,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "page_id": _parse_bigint(entry.fields.get("page-id", "")),
        "url": entry.fields.get("warc-target-uri"),
        "date": entry.fields["warc-date"],
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _parse_bigint(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def _batch_rows(rows: Iterator[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += max(row.get("payload_bytes", 0), row["length"])
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
