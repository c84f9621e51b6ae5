"""Tests for WARC reading and writing. The archives are synthetic, some deliberately corrupted."""

import gzip
import random
import re
from collections import Counter
from datetime import datetime, timezone
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest

from spinrank.llm import tables
from spinrank.llm.web.warc_reader import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    list_archives,
    read_records,
    resolve_revisits,
)
from spinrank.llm.web.warc_writer import write_archives
from spinrank.runtime import materialize
from tests.llm.corpora import (
    collect_row_counts,
    make_dataframe,
    make_edge_case_pages,
    with_conflicting_columns,
)


def make_gzip_member(
    block: bytes, level: int = 6, headers: bytes = b"WARC-Type: resource"
) -> bytes:
    record_header = b"WARC/1.0\r\n%b\r\ncontent-length: %d" % (headers, len(block))
    return gzip.compress(b"\r\n\r\n".join([record_header, block, b""]), level)


def read_in_splits(content: bytes, split_bytes: int) -> list:
    reader = ArchiveReader(pa.BufferReader(content), "archive")
    starts = range(0, len(content), split_bytes)
    return [
        member
        for start in starts
        for member in reader.owned(start, start + split_bytes)
    ]


@pytest.mark.parametrize(
    "split_bytes, inner_records", [(1, 2), (97, 3), (30_001, 400), (10**9, 2)]
)
def test_each_record_is_read_by_one_split_despite_false_boundaries(
    split_bytes, inner_records
):
    rng = random.Random(split_bytes)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(300)) for _ in range(inner_records)
    )
    false_boundary_blocks = [
        GZIP_MAGIC * 30,
        gzip.compress(b"no record"),
        nested_archive,
    ]
    blocks = [b"", *false_boundary_blocks, rng.randbytes(999), nested_archive]
    members = [make_gzip_member(block, level=0) for block in blocks]
    parsed_members = read_in_splits(b"".join(members), split_bytes)
    assert [(m.end, m.block) for m in parsed_members] == list(
        zip(accumulate(map(len, members)), blocks)
    )


@pytest.mark.parametrize("split_bytes", [150, 10**9])
def test_corrupt_archives_raise_an_error(split_bytes):
    members = [make_gzip_member(random.Random(n).randbytes(200)) for n in range(8)]
    valid_archive = b"".join(members)
    bit_flipped = (
        valid_archive[:1000] + bytes([valid_archive[1000] ^ 1]) + valid_archive[1001:]
    )
    single_member = gzip.compress(b"".join(map(gzip.decompress, members)))
    for content in (
        valid_archive[:-5],
        bit_flipped,
        b"?" + valid_archive,
        single_member,
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_splits(content, split_bytes)


def test_pages_round_trip_with_small_splits(spark, out_dir):
    pages_df = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_pages(), tables.PAGES_SCHEMA)
    )
    written_files = write_archives(pages_df, out_dir).collect()
    # Simulate a partial file left behind by a lost executor.
    (next(Path(out_dir).glob("warc-*")) / "unfinished.warc.gz").write_bytes(
        make_gzip_member(b"x")[:-3]
    )
    records_df = materialize(
        read_records(list_archives(spark, out_dir), split_bytes=9000)
    )
    assert sum(row.length for row in records_df.collect()) == sum(
        row.size for row in written_files
    )
    assert collect_row_counts(
        resolve_revisits(records_df), "page_id", "url", "payload"
    ) == Counter(
        (
            page_id,
            url and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url),
            (html or "").encode(),
        )
        for page_id, url, html in make_edge_case_pages()
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_row_counts(revisits_df, "page_id", "payload") == Counter(
        (n, b"") for n in (31, 32, None, 43, 61)
    )


def test_writes_standard_gzipped_warc(spark, out_dir):
    page_df = make_dataframe(
        spark, [(7, "http://example.com/", "é")], tables.PAGES_SCHEMA
    )
    write_archives(
        page_df, out_dir, captured_at=datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
    )
    (path,) = Path(out_dir).glob("*/*.warc.gz")
    header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    headers = dict(line.split(": ") for line in lines)
    assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2024-03-01T12:00:00Z")
    assert re.fullmatch(
        r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", headers["WARC-Record-ID"]
    )
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert int(headers["Content-Length"]) == len(block) - 4


def test_lists_and_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "a crawl").mkdir()
    folded_header_member = make_gzip_member(
        b"plain", headers=b"warc-type: metadata\r\nX-Note: two\r\n lines"
    )
    (tmp_path / "a crawl/0.warc.gz").write_bytes(folded_header_member)
    (tmp_path / "a crawl/empty.warc.gz").touch()
    (record,) = read_records(list_archives(spark, str(tmp_path))).collect()
    assert (record.record_type, record.page_id, record.payload) == (
        "metadata",
        None,
        b"plain",
    )
    assert record.headers["x-note"] == "two lines"
