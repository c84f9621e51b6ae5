"""Read gzipped WARC archives of any size in parallel, without an index.

Each archive is divided into byte-range splits. A task scans its split for the gzip magic bytes,
validates each candidate by decoding it as a WARC record, and then reads members sequentially. It
owns the records that start inside its split, and reads past the end to finish the last one.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from spinrank.llm.common.arrays import batch_by_weight
from spinrank.llm.common.groups import ddl_to_arrow_schema
from spinrank.llm.web.warc_writer import ARCHIVES_TABLE, GZIP_WBITS, PAGE_ID_HEADER
from spinrank.operators.skew import skew_join
from spinrank.sources import snapshots

SPLIT_BYTES = 32 * 2**20
GZIP_MAGIC = b"\x1f\x8b\x08"
# A payload may itself be an archive, stored uncompressed inside its member. Deflate limits stored
# blocks to this many bytes, so a longer chain of valid members cannot be a false positive.
MAX_STORED_BLOCK_BYTES = 65_535

_BUFFER_BYTES = 2**22
_STEP_BYTES = 2**13
_RECORD_SCHEMA = (
    "path string, offset long, length long, headers map<string,string>, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when an archive has no valid record at an expected record boundary."""


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return (path, size) of the published archives, falling back to a recursive ``*.warc.gz`` scan."""
    if snapshot := snapshots.get_latest_snapshot(spark, archive_dir):
        return snapshot.read(ARCHIVES_TABLE)
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    files = spark.read.load(archive_dir, "binaryFile", **options)
    return files.select("_metadata.file_path", "length").toDF("path", "size")


def read_records(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read each record in ``archives`` (path, size) exactly once. A corrupt archive raises an error.

    The output columns are page_id, url, record_type, record_id, original_id, payload, ``headers``
    (keyed by lowercase name), and the gzip member's path, offset and length. Missing headers yield
    null. The payload is the record's content block, with the HTTP headers stripped if it is an HTTP
    message.
    """
    split_starts = sequence(lit(0), col("size") - 1, lit(split_bytes))
    splits = archives.filter(col("size") > 0).select(
        "path", explode(split_starts).alias("start")
    )
    schema = ddl_to_arrow_schema(_RECORD_SCHEMA)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, path = FileSystem.from_uri(split["path"])
            with filesystem.open_input_file(path) as file:
                members = ArchiveReader(file, path).owned(
                    split["start"], split["start"] + split_bytes
                )
                sized_rows = (
                    (len(member.block) + 1000, member.row(split["path"]))
                    for member in members
                )
                for chunk in batch_by_weight(sized_rows, _BUFFER_BYTES):
                    yield pa.RecordBatch.from_pylist(chunk, schema)

    headers = col("headers")
    partitioned_splits = splits.repartitionByRange(
        max(1, splits.count()), "path", "start"
    )
    return partitioned_splits.mapInArrow(read_splits, _RECORD_SCHEMA).select(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        "*",
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, whose page id becomes ``refers_to``.

    These values are null if the response is missing. ``records`` is scanned several times, so
    materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(col("record_type") == "response").select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = skew_join(
        revisits, responses.dropDuplicates(["original_id"]), "original_id", "left"
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


@dataclass(frozen=True)
class GzipMember:
    """A WARC record with the start and end offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes

    def row(self, path: str) -> dict:
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return {
            "path": path,
            "offset": self.start,
            "length": self.end - self.start,
            "headers": self.headers,
            "payload": self.block.partition(b"\r\n\r\n")[2] if is_http else self.block,
        }


class ArchiveReader:
    """Random-access reader for the gzip members of an open archive file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffer_start = b"", 0

    def owned(self, start: int, end: int) -> Iterator[GzipMember]:
        """Yield the members that start in the byte range [start, end).

        The member chain is also validated for some distance past ``end``, because corruption there
        would make the next split silently skip the members that precede it.
        """
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size) and (member := self._member_at(offset)):
            yield member
            offset = member.end
        if (corrupt_offset := self._break_in_chain(offset)) is not None:
            raise CorruptArchiveError(
                f"{self._name} has no valid record at byte {corrupt_offset}"
            )

    def _first_member(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, min(end, self._size), _STEP_BYTES):
            data = self._read(
                chunk_start, min(_STEP_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            magic_pos = -1
            while (magic_pos := data.find(GZIP_MAGIC, magic_pos + 1)) >= 0:
                if self._break_in_chain(chunk_start + magic_pos) is None:
                    return chunk_start + magic_pos
        return None

    def _break_in_chain(self, start: int) -> int | None:
        offset = start
        while offset < self._size and offset - start <= MAX_STORED_BLOCK_BYTES:
            if (member := self._member_at(offset)) is None:
                return offset
            offset = member.end
        return None

    def _member_at(self, start: int) -> GzipMember | None:
        """Return the member at ``start``, or None unless it has a valid checksum and one record."""
        decompressor = zlib.decompressobj(GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            data = self._read(offset, _STEP_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(data)
        raw_headers, _, body = bytes(content).partition(b"\r\n\r\n")
        unfolded = (
            raw_headers.decode(errors="replace")
            .replace("\r\n ", " ")
            .replace("\r\n\t", " ")
        )
        fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length = headers.get("content-length", "")
        if (
            not length.isdecimal()
            or len(body) < int(length)
            or body[int(length) :].strip()
        ):
            return None
        return GzipMember(
            start, offset - len(decompressor.unused_data), headers, body[: int(length)]
        )

    def _read(self, start: int, n_bytes: int) -> bytes:
        end = min(start + n_bytes, self._size)
        if start < self._buffer_start or end > self._buffer_start + len(self._buffer):
            length = min(_BUFFER_BYTES, self._size - start)
            self._buffer, self._buffer_start = self._file.read_at(length, start), start
        return self._buffer[start - self._buffer_start : end - self._buffer_start]
