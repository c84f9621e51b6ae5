"""Remove boilerplate lines shared by many documents, using only DataFrame functions.

Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared by
a 128-bit hash after trimming ASCII whitespace and lowercasing ASCII letters. Blank lines are always
kept. A common line is removed from every document, including the first one it appears in. Rows with
the same id and text count as one document, but each still produces an output row.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from spinrank.llm.common.frames import (
    skew_safe_join,
    stored,
    unwrap_documents,
    wrap_documents,
)
from spinrank.llm.line_runs import HASH_COLUMNS, LineCountStore
from spinrank.runtime import create_scratch_folder, scratch_scope


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate`` but only safe on ASCII input."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return (row_key, position, hash_high, hash_low) for every non-blank line."""
    lines = wrap_documents(docs).select(
        "row_key", posexplode(split("text", "\n")).alias("at", "line")
    )
    trimmed = lines.withColumn("line", btrim("line", lit(string.whitespace)))
    normalized = trimmed.filter(col("line") != "").withColumn(
        "line", _lower_ascii(col("line"))
    )
    hashes = [xxhash64(lit(name), "line").alias(name) for name in HASH_COLUMNS]
    return normalized.select("row_key", col("at").alias("position"), *hashes)


def dedup_lines(
    docs: DataFrame, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents across the corpus.

    Lines are counted in a temporary store in ``batches`` batches, which bounds the size of each
    shuffle without affecting the result. Returns the input rows with the cleaned ``text`` (never
    null), ``n_lines`` (the count before cleaning) and ``n_dropped``.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    with scratch_scope() as scope:
        lines = stored(hash_lines(docs))
        runs = LineCountStore(
            docs.sparkSession, create_scratch_folder(docs.sparkSession), min_documents
        )
        for batch_index in range(batches):
            runs.add(
                f"part-{batch_index}",
                lines.filter(pmod(F.hash("row_key"), batches) == batch_index),
            )
        drop_positions = scope.keep(_find_common_line_positions(lines, runs))
    return _drop_lines(docs, drop_positions)


def dedup_batch(docs: DataFrame, runs: LineCountStore, batch: str) -> DataFrame:
    """Add a batch to the persistent store ``runs`` and drop its lines that are common so far.

    Earlier batches are not reprocessed. The output schema matches ``dedup_lines``.
    """
    with scratch_scope() as scope:
        lines = stored(hash_lines(docs))
        runs.add(batch, lines)
        drop_positions = scope.keep(_find_common_line_positions(lines, runs))
    return _drop_lines(docs, drop_positions)


def _find_common_line_positions(lines: DataFrame, runs: LineCountStore) -> DataFrame:
    common_lines = skew_safe_join(lines, runs.common_among(lines), HASH_COLUMNS, "semi")
    return stored(
        common_lines.groupBy("row_key").agg(collect_set("position").alias("dropped"))
    )


def _drop_lines(docs: DataFrame, drop_positions: DataFrame) -> DataFrame:
    rows = skew_safe_join(wrap_documents(docs), drop_positions, "row_key").withColumn(
        "lines", split("text", "\n")
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    cleaned_text = array_join(
        transform(keep_positions, lambda pos: col("lines")[pos]), "\n"
    )
    return unwrap_documents(
        rows,
        text=when(col("dropped").isNull(), col("text")).otherwise(cleaned_text),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
