"""Write pages as WARC 1.1 archives, with one gzip member per record."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)

from spinrank.files import Location
from spinrank.llm.common.frames import (
    skew_safe_join,
    text_or_empty,
    nulls_last_key,
    stored,
)
from spinrank.runtime import scratch_scope
from spinrank.sources import snapshots

ARCHIVES_TABLE = "archives"
PAGE_ID_HEADER = "WARC-Page-ID"
# The profile URI that the WARC standard defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_WBITS = 16 + zlib.MAX_WBITS

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_ESCAPES = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A"}


def write_archives(
    pages: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return the archives' (path, size).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id (nulls last) is written as a response, and the others as revisits of it. Rows tied for the
    lowest id are all responses. Null html becomes an empty payload, a null id or URL omits the
    corresponding header, and whitespace in URLs is percent-encoded. Record ids are derived from the
    content, so identical rows share an id.

    Each task attempt writes its own file, and only the files listed in the manifest published in
    ``out_dir`` are committed output. The filesystem must be supported by PyArrow.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    location = Location(pages.sparkSession, f"{out_dir}/warc-{uuid.uuid4().hex[:12]}")
    location.make_folder()
    base_uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record.as_buffer() for batch in batches for record in batch["record"]
        )
        if (first_record := next(records, None)) is None:
            return
        uri = f"{base_uri}/{uuid.uuid4().hex}.warc.gz"
        filesystem, path = FileSystem.from_uri(uri)
        size = 0
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
                size += archive.write(compressor.compress(record) + compressor.flush())
        yield pa.record_batch({"path": [uri], "size": [size]})

    with scratch_scope():
        captures = _with_revisit_targets(_build_captures(pages), min_revisit_bytes)
        records = captures.select(
            _format_warc_record(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}").alias("record")
        )
        archives = records.mapInArrow(write_partition, "path string, size long")
        return snapshots.publish_table(out_dir, ARCHIVES_TABLE, archives)


def _build_captures(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    for char, escaped in _URL_ESCAPES.items():
        url = replace(url, lit(char), lit(escaped))
    captures = pages.select(
        col("page_id").cast("long").alias("page_id"),
        nulls_last_key("page_id").alias("place"),
        url.alias("url"),
        text_or_empty("html").alias("payload"),
        sha2(text_or_empty("html"), 256).alias("digest"),
    )
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    # Format the hash as a name-based UUID: version 3, variant 8.
    uuid_format = "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    return captures.withColumn("record_id", regexp_replace(record_hash, *uuid_format))


def _with_revisit_targets(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the revisited record's id (null for responses), shuffling only digests."""
    originals = (
        captures.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct("place", "record_id")).alias("first"),
            count("*").alias("copies"),
        )
        .filter(col("copies") > 1)
        .select("digest", "first.*")
        .toDF("digest", "first_place", "original")
    )
    original_id = when(col("place") > col("first_place"), col("original"))
    return skew_safe_join(captures, stored(originals), "digest").withColumn(
        "original", original_id
    )


def _format_warc_record(warc_date: str) -> Column:
    is_revisit = col("original").isNotNull()
    http_header = format_string(_HTTP_HEADER_TEMPLATE, octet_length("payload"))
    body = when(is_revisit, "").otherwise(col("payload"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": col("url"),
        PAGE_ID_HEADER: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("original"),
        "Content-Type": lit("application/http;msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    ]
    blank_line = lit("\r\n\r\n")
    warc_header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(warc_header, blank_line, http_header, body, blank_line).cast("binary")
