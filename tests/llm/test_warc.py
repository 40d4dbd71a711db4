"""Tests for reading and writing WARC archives. All pages, URLs and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from filingmart.llm.queries import archived_pages
from filingmart.llm.sql import ARCHIVED_PAGES_SQL
from filingmart.llm.warc import list_archives, read_archives, write_archives
from filingmart.llm.warc_format import CorruptRange, Record, format_record, read_archive
from tests.llm.support import generate_text
from tests.support import assert_matches_sql, count_values

PAGES_SCHEMA = "page_id long, url string, html string, digest string"


def make_warc_record(record_id, compressed, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(
        fields,
        generate_text(record_id, 8).encode() if block is None else block,
        compressed,
    )


def read(archive, **limits):
    """Return an archive's record blocks and corrupt ranges, asserting that its entries cover every byte."""
    entries = list(read_archive(pa.BufferReader(archive), **limits))
    position = 0
    for offset, length in dict.fromkeys(
        (entry.offset, entry.length) for entry in entries
    ):
        assert offset == position
        position += length
    assert position == len(archive)
    return [e.block for e in entries if isinstance(e, Record)], [
        e for e in entries if isinstance(e, CorruptRange)
    ]


@pytest.mark.parametrize("compressed", [True, False])
def test_corruption_at_any_offset_does_not_affect_other_records(compressed):
    first, middle, last = (
        make_warc_record(record_id, compressed) for record_id in range(3)
    )
    all_blocks, baseline_gaps = read(first + middle + last)
    assert (len(all_blocks), baseline_gaps) == (3, [])
    for offset in range(1, len(middle)):
        corrupted = (
            middle[:offset] + bytes([middle[offset] ^ 0x41]) + middle[offset + 1 :]
        )
        blocks, gaps = read(first + corrupted + last)
        assert (blocks, [gap[:2] for gap in gaps]) in [
            (all_blocks, []),
            (all_blocks[::2], [(len(first), len(middle))]),
        ]
        blocks, gaps = read(first + middle[:offset] + last)
        assert (blocks, [gap[:2] for gap in gaps]) == (
            all_blocks[::2],
            [(len(first), offset)],
        )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk \x1f\x8b\x08 WARC/1.0\r\n junk", "no_version_line"),
        (make_warc_record(1, True)[:-5] + b"\0" * 5, "bad_gzip"),
        (gzip.compress(b"no record"), "no_version_line"),
        (make_warc_record(1, False, b"abc").replace(b"\nabc", b"\nabd"), "bad_digest"),
        (
            make_warc_record(1, False, b"abc").replace(b"Length: 3", b"Length: 5"),
            "bad_length",
        ),
        (
            make_warc_record(1, False, b"abc").replace(b"Length: 3", b"Length: 99999"),
            "truncated",
        ),
        (make_warc_record(1, False).replace(b"WARC-Date", b"Other"), "bad_header"),
        (make_warc_record(1, True, b"\0" * 100_000), "too_large"),
    ],
    ids=range(8),
)
def test_corrupt_range_reports_failure_reason(damaged, reason):
    blocks, gaps = read(
        damaged + make_warc_record(2, True, b"after"), max_unit_bytes=10_000
    )
    assert (blocks, gaps) == ([b"after"], [CorruptRange(0, len(damaged), reason)])


def test_resyncs_after_long_corrupt_range_and_ignores_records_nested_in_valid_record():
    outer_record = make_warc_record(
        0, False, make_warc_record(1, False) + make_warc_record(2, True)
    )
    noise = random.Random(1).randbytes(2**21 - 3)
    blocks, gaps = read(
        outer_record
        + noise
        + make_warc_record(3, False)
        + gzip.compress(make_warc_record(4, False) + make_warc_record(5, False))
        + b"\x1f"
    )
    assert len(blocks) == 4
    assert [gap.length for gap in gaps] == [len(noise), 1]
    assert read(b"") == ([], [])


def test_skips_only_corrupt_record_in_multi_record_gzip_member(spark, tmp_path):
    first, middle, last = (
        make_warc_record(record_id, False, block)
        for record_id, block in enumerate([b"one", b"two", b"three"])
    )
    leading_record = make_warc_record(9, True, b"before")
    member = gzip.compress(first + middle.replace(b"\ntwo", b"\ntoo") + last + b"?")
    blocks, gaps = read(leading_record + member)
    assert blocks == [b"before", b"one", b"three"]
    assert gaps == [
        CorruptRange(
            len(leading_record), len(member), "bad_digest", len(first), len(middle)
        ),
        CorruptRange(
            len(leading_record),
            len(member),
            "no_version_line",
            len(first + middle + last),
            1,
        ),
    ]
    (tmp_path / "whole.warc.gz").write_bytes(leading_record + member)
    archives = read_archives(list_archives(spark, str(tmp_path)))
    assert (
        archives.records.count(),
        count_values(archives.gaps, *CorruptRange._fields),
    ) == (3, dict.fromkeys(gaps, 1))


def test_size_limit_applies_per_record_within_gzip_member():
    blocks = [
        random.Random(seed).randbytes(150_000 if seed == 7 else 50_000)
        for seed in range(80)
    ]
    records = [
        make_warc_record(record_id, False, block)
        for record_id, block in enumerate(blocks)
    ]
    # Simulate corruption with a Content-Length that extends into the next record.
    records[39] = records[39].replace(b"Length: 50000", b"Length: 99999")
    actual_blocks, gaps = read(
        gzip.compress(b"".join(records), 1) + make_warc_record(80, True, b"after"),
        max_unit_bytes=100_000,
    )
    assert actual_blocks == [*blocks[:7], *blocks[8:39], *blocks[40:], b"after"]
    assert [gap[2:] for gap in gaps] == [
        (reason, sum(map(len, records[:index])), len(records[index]))
        for index, reason in ((7, "too_large"), (39, "bad_length"))
    ]


def test_scans_large_gzip_member_with_bounded_memory():
    record = make_warc_record(1, False, random.Random(1).randbytes(100_000))
    # Simulate corruption with a Content-Length that makes the reader overshoot by megabytes and then backtrack.
    archive = gzip.compress(
        record * 200
        + record.replace(b"Length: 100000", b"Length: 3000000")
        + record * 200,
        0,
    )
    tracemalloc.start()
    entry_types = [type(entry) for entry in read_archive(pa.BufferReader(archive))]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [Record] * 200 + [CorruptRange] + [Record] * 200
    assert peak_bytes < len(archive) / 2


def test_reads_third_party_record_with_folded_headers_and_base32_digest():
    digest = base64.b32encode(hashlib.sha1(b"abc").digest())
    header = b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Record-ID: <a>\r\nWARC-Date:\r\n 2024\r\nContent-Length: 3\r\n"
    assert read(
        header + b"WARC-Block-Digest: sha1:" + digest + b"\r\n\r\nabc\r\n\r\n"
    ) == ([b"abc"], [])


def test_edge_case_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path
):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = generate_text(1, 300_000) + "\r\n\r\nWARC/1.1\r\n"
    html_by_id = {
        5: large_html,
        2: large_html,
        9: large_html,
        1: small_html,
        3: small_html,
        4: None,
        6: "",
        7: long_html,
        None: large_html,
    }
    rows = [
        (page_id, "https://a.invalid/\r\nWARC/1.1" if html else None, html, "x")
        for page_id, html in html_by_id.items()
    ]
    archive_dir = tmp_path / "web archives"
    write_archives(
        spark.createDataFrame(rows + rows[:2], PAGES_SCHEMA),
        str(archive_dir),
        archive_bytes=1000,
    )
    (archive_dir / "_pages-of-a-lost-task.warc.gz").write_bytes(
        make_warc_record(0, True)
    )
    archives = read_archives(list_archives(spark, str(archive_dir)))

    captures = archives.captures().collect()
    assert len(captures) == archives.entries.count() == len(rows) + 2
    assert {row.page_id: row.payload.decode() for row in captures} == {
        page_id: html or "" for page_id, html in html_by_id.items()
    }
    assert {
        row.page_id: row.refers_to for row in captures if row.record_type == "revisit"
    } == {5: 2, 9: 2}
    assert {row.url for row in captures} == {
        "https://a.invalid/%0D%0AWARC%2F1.1",
        "about:blank",
    }


def test_corrupt_file_yields_remaining_pages_and_quarantine_log(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(page_id, None, generate_text(page_id % 3), "x") for page_id in range(4)],
        PAGES_SCHEMA,
    )
    files = write_archives(pages_df, str(tmp_path))
    target_record = read_archives(files).records.filter("page_id = 0").first()
    content = bytearray(Path(target_record.path).read_bytes())
    content[target_record.offset + target_record.length // 2] ^= 0xFF
    Path(target_record.path).write_bytes(content)

    recovered = read_archives(files)
    assert count_values(recovered.gaps, "path", "offset", "length") == {
        (target_record.path, target_record.offset, target_record.length): 1
    }
    expected_sizes = {
        (1, len(generate_text(1))): 1,
        (2, len(generate_text(2))): 1,
        (3, None): 1,
    }
    assert (
        count_values(recovered.captures(), "page_id", "payload_bytes") == expected_sizes
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_archives(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        )
        .captures()
        .isEmpty()
    )


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), sample_dir, ARCHIVED_PAGES_SQL
    )
