"""Job entry points that run each operator on its full input table in a data directory."""

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, octet_length, sha2, size

from spinrank.functions.columns import DEFAULT_SEED
from spinrank.llm import chunk_dedup, decontamination, line_dedup, mixing, quality
from spinrank.llm.common.frames import stored
from spinrank.llm.jaccard.join import jaccard_join
from spinrank.llm.suffixes.dedup import remove_duplicate_substrings
from spinrank.llm.tables import read_benchmark, read_documents, read_pages
from spinrank.llm.token_counts import Tokenizer, TokenRollup
from spinrank.llm.web.extraction import extract_text
from spinrank.llm.web.warc_reader import read_records, resolve_revisits
from spinrank.llm.web.warc_writer import write_archives
from spinrank.runtime import resolve_output_folder

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"


def common_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 10, batches: int = 4
) -> DataFrame:
    """Drop boilerplate lines and report each document's line counts and cleaned-text hash."""
    cleaned = line_dedup.dedup_lines(
        read_documents(spark, data_dir), min_documents, batches
    )
    kept_sha256 = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", kept_sha256)


def contamination_report(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Search all passages for benchmark items and report the items found in each document."""
    docs = read_documents(spark, data_dir)
    items = read_benchmark(spark, data_dir)
    criteria = decontamination.ContaminationCriteria(min_score=min_score)
    flagged = decontamination.flag_contamination(docs, items, criteria)
    n_items = size("item_ids").cast("long").alias("n_items")
    return flagged.select("doc_id", "contaminated", n_items, "item_ids")


def source_mix_report(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mix sources with round-robin weights and report the copies and words sampled per document."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_cyclic_mix(docs, weights, share, max_repeats)
    columns = ["doc_id", "size", "source_size", "target", "taken", "copies", "source"]
    return mixing.sample_copy_counts(docs, plan, seed).select(columns)


def repeated_string_report(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove substrings seen in an earlier document and report removal statistics per document."""
    return _build_removal_report(
        remove_duplicate_substrings(read_documents(spark, data_dir), window), "kept"
    )


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, policy: str = "v2"
) -> DataFrame:
    """Write the quality ledger and report each document's metrics and policy results."""
    ledger = quality.Ledger.build(read_documents(spark, data_dir), out_dir)
    results = ledger.verdicts(quality.POLICIES[policy])
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = results.drop(*leading_cols, "kept").columns
    return results.select(
        *leading_cols,
        ledger.rejects(quality.BASE_POLICY).alias("base_failed"),
        "kept",
        *other_cols,
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Update a token rollup and return its totals by source, language and tokenizer version.

    ``vocabulary`` is the path to a tokenizer file and defaults to one under ``TOKENIZER_DIR``.
    The input is treated as a full snapshot of the corpus: a rerun into ``out_dir`` applies only the
    inserts, deletes and updates since the last run. If ``batch`` is given, the input is instead
    appended idempotently as an incremental batch with that name.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    rollup = TokenRollup(spark, resolve_output_folder(spark, out_dir, "token_totals"))
    docs = read_documents(spark, data_dir)
    tokenizers = [Tokenizer.from_file(path)]
    if batch:
        rollup.commit(batch, tokenizers, inserts=docs)
    else:
        rollup.sync(f"sync-{uuid.uuid4().hex}", tokenizers, docs)
    return rollup.totals()


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Self-join on shingle Jaccard similarity and report each document's component and match count."""
    return jaccard_join(read_documents(spark, data_dir), width, threshold)


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC archives and report each page's record and payload metadata."""
    folder = resolve_output_folder(spark, out_dir, "archive_round_trip")
    records = read_records(write_archives(read_pages(spark, data_dir), folder))
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    record_cols = ["page_id", "record_type", "record_id", "original_id"]
    resolved = resolve_revisits(
        stored(records.withColumns(payload_cols)[[*record_cols, *payload_cols]]),
        payload_cols,
    )
    return resolved.select("page_id", *payload_cols, "record_type", "refers_to")


def repeated_chunk_report(
    spark: SparkSession, data_dir: str, radius: int = 24, min_bytes: int = 50
) -> DataFrame:
    """Deduplicate content-defined chunks and report removal statistics per document."""
    cleaned = chunk_dedup.dedup_chunks(
        read_documents(spark, data_dir), radius, min_bytes
    )
    return _build_removal_report(cleaned, "text")


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every page as plain text, preserving block, list and table structure."""
    rendered = extract_text(read_pages(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return rendered.select("page_id", "url", "title", "text", n_chars)


def _build_removal_report(cleaned: DataFrame, kept: str) -> DataFrame:
    n_spans = size("spans").cast("long").alias("n_spans")
    kept_sha256 = sha2(kept, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, kept_sha256)
