"""DataFrame helpers for materializing operator results and joining them back to documents."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from spinrank.operators.skew import skew_join
from spinrank.runtime import materialize, temporary_settings

# A lookup table is broadcast only if its measured memory footprint is at most this size.
BROADCAST_BYTES = 64 * 2**20
MAX_ID = 2**63 - 1

# A row can be several megabytes, so the Parquet writer must check its buffer size after every row.
_WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
}
_LOW_MEMORY_SETTINGS = {
    # The JVM and each Python worker hold several copies of a batch, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame) -> DataFrame:
    """Call ``materialize`` with wide-row settings. Upstream shuffle files are deleted immediately."""
    with temporary_settings(df.sparkSession, _LOW_MEMORY_SETTINGS):
        return materialize(df, options=_WIDE_ROW_OPTIONS)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def text_or_empty(text: str = "text") -> Column:
    return coalesce(col(text).cast("string"), lit(""))


def nulls_last_key(id_column: str = "doc_id") -> Column:
    """Return a sort key that orders by id with nulls last."""
    return coalesce(col(id_column).cast("long"), lit(MAX_ID))


def digest(value: Column | str) -> Column:
    """Return the SHA-256 hash of a string or binary value, truncated to 16 bytes."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key() -> Column:
    """Hash the id and text into a key, so rows with null or duplicate ids differ if their texts do."""
    return digest(concat(text_or_empty("doc_id"), lit(":"), text_or_empty()))


def wrap_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text, row_key, row), with non-null text and all input columns nested in ``row``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        row_key().alias("row_key"),
        struct("*").alias("row"),
    )


def unwrap_documents(wrapped: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by ``wrap_documents``, adding or replacing those in ``results``."""
    row = reduce(
        lambda acc, result: acc.withField(*result), results.items(), col("row")
    )
    return wrapped.select(row.alias("row")).select("row.*")


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's in-memory size per row. Arrays must contain primitive numeric values."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        return 16 + coalesce(octet_length(field.name).cast("long"), lit(0))
    if isinstance(field.dataType, ArrayType):
        return 24 + 8 * coalesce(array_size(field.name).cast("long"), lit(0))
    return lit(8)


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized ``lookup`` table, one row per key, to ``rows`` that may have skewed keys.

    A lookup table of at most ``BROADCAST_BYTES`` is broadcast to avoid shuffling the rows and their
    texts. A larger one uses a shuffle join with salted hot keys.
    """
    row_bytes = sum(map(_estimate_field_bytes, lookup.schema), lit(32))
    if (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
        return rows.join(
            broadcast(lookup), keys if isinstance(keys, str) else [*keys], how
        )
    return skew_join(rows, lookup, keys, how)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize (text_id, text_key, first_id, copies, n_bytes, text) for each distinct text.

    ``text_key`` is the text's ``digest`` and ``first_id`` is the minimum ``nulls_last_key`` among its
    duplicates. Duplicates are aggregated before the shuffle, so they do not cause skew.
    """
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min(nulls_last_key()).alias("first_id"), count("*").alias("copies")
    )
    return stored(
        texts.select(
            monotonically_increasing_id().alias("text_id"),
            digest("text").alias("text_key"),
            "first_id",
            "copies",
            octet_length("text").alias("n_bytes"),
            "text",
        )
    )


def sum_column(rows: DataFrame, value: Column | str) -> int:
    return rows.agg(F.sum(value)).first()[0] or 0
