"""File utilities for any file system that Spark is configured to use."""

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Ids are random strings over a small alphabet, which the default codec barely compresses.
ID_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}
# Recommendation lists repeat the same track ids. Parquet's default dictionary page holds only
# about 50,000 ids, after which the writer falls back to plain encoding.
LIST_WRITE_OPTIONS = ID_WRITE_OPTIONS | {"parquet.dictionary.page.size": 16 * 2**20}


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer, with dictionary encoding disabled if ``df`` has vector columns.

    Attempting to dictionary-encode vectors gains nothing and doubles their write time.
    """
    has_vectors = any(
        dtype in ("array<float>", "array<double>") for _, dtype in df.dtypes
    )
    return df.write.format("parquet").option(
        "parquet.enable.dictionary", not has_vectors
    )


class Location:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.name = str(path).rstrip("/").rpartition("/")[2]
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded URI, as returned by ``DataFrame.inputFiles``."""
        return cls(spark, unquote(uri))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def stamp(self) -> int:
        """Return a fingerprint of the file's path, size and modification time."""
        status = self._system.getFileStatus(self._path)
        metadata = (
            f"{self._path.toString()} {status.getLen()} {status.getModificationTime()}"
        )
        return int.from_bytes(hashlib.sha256(metadata.encode()).digest()[:16], "big")

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries unaware of Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename_to(self, target: "Location") -> None:
        """Rename the file. Fails if ``target`` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"{target._path.toString()} exists already")

    def remove(self) -> None:
        """Recursively delete a scratch directory created by this application."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)
