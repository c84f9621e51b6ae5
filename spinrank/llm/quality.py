"""Rule-based quality filtering backed by a ledger of per-document metrics.

Metrics are computed once, and policies only read the stored failure bitmask. Words are split on
ASCII whitespace and lines on line feeds. A null text has no words. Rules are never renumbered and
policies are never modified, so existing ledgers stay readable.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    create_map,
    explode,
    expr,
    lit,
    shiftleft,
    when,
)

from spinrank.llm.common.arrays import (
    occurrence_counts,
    mix64,
    offsets_to_row_indices,
    run_start_mask,
)
from spinrank.llm.common.frames import skew_safe_join, unwrap_documents, wrap_documents
from spinrank.llm.common.texts import Texts, hash_ngrams, find_mask_runs, slices
from spinrank.runtime import create_scratch_folder
from spinrank.sources import snapshots

SYMBOLS = b"#*$%&|<>"
BULLETS = ("-", "*", "•", "·")
ELLIPSES = ("...", "…")
REPEAT_WINDOW = 3

MEASUREMENTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines whose first word is a bullet",
    "n_ellipsis_lines": "lines whose last word ends in an ellipsis",
    "n_letter_words": "words with a letter, or a character from U+00C0 on",
    "n_capitals": "letters from A to Z",
}


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when the SQL ``condition`` on its metrics is true."""

    bit: int
    name: str
    condition: str


RULES = (
    QualityRule(0, "too_short", "n_words < 50"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    QualityRule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
    ),
    QualityRule(5, "few_letters", "100 * n_letter_words < 80 * n_words"),
    QualityRule(6, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(7, "cut_off_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(8, "shouting", "100 * n_capitals > 40 * word_chars"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]


BASE_POLICY = QualityPolicy("v1", ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "mostly_bullets",
        "cut_off_lines",
        "shouting",
    ),
)
POLICIES = {policy.version: policy for policy in (BASE_POLICY, PROSE_POLICY)}


@dataclass(frozen=True)
class Ledger:
    """Persisted ``entries`` (doc_id, row_key, metrics, failures) and each rule's bit position."""

    entries: DataFrame
    bits: dict[str, int]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        rules: Sequence[QualityRule] = RULES,
    ) -> "Ledger":
        """Compute metrics in a single pass without a shuffle and publish the ledger to ``folder``."""
        bits = {rule.name: rule.bit for rule in rules}
        if len(set(bits.values()) & set(range(63))) != len(rules):
            raise ValueError(
                "rules need distinct names, and distinct bits from 0 to 62"
            )
        schema = ", ".join(
            ["doc_id long, row_key binary", *(f"{m} long" for m in MEASUREMENTS)]
        )
        metrics_df = (
            wrap_documents(docs).drop("row").mapInArrow(_compute_batch_metrics, schema)
        )
        failure_mask = sum(
            (shiftleft(expr(rule.condition).cast("long"), rule.bit) for rule in rules),
            lit(0).cast("long"),
        )
        snapshot = snapshots.publish(
            folder or create_scratch_folder(docs.sparkSession),
            {"ledger": metrics_df.withColumn("failures", failure_mask)},
            {"bits": bits, "conditions": {rule.name: rule.condition for rule in rules}},
        )
        return cls(snapshot.read("ledger"), bits)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Ledger":
        snapshot = snapshots.load(spark, folder)
        return cls(snapshot.read("ledger"), snapshot.properties["bits"])

    def mask(self, policy: QualityPolicy) -> int:
        if missing_rules := set(policy.rules) - set(self.bits):
            raise ValueError(
                f"the ledger was built without the rules {sorted(missing_rules)}"
            )
        return sum(1 << self.bits[name] for name in set(policy.rules))

    def rejects(self, policy: QualityPolicy) -> Column:
        """Return a predicate that is true for entries the policy rejects."""
        return col("failures").bitwiseAND(self.mask(policy)) != 0

    def verdicts(self, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
        """Return the entries with the ``policy`` version and a boolean ``kept`` column."""
        result_cols = {"policy": lit(policy.version), "kept": ~self.rejects(policy)}
        return self.entries.withColumns(result_cols).drop("row_key")

    def filter(
        self, docs: DataFrame, policy: QualityPolicy = PROSE_POLICY
    ) -> DataFrame:
        """Drop the rows of ``docs`` that the policy rejects, leaving the others unchanged."""
        rejected_keys = (
            self.entries.filter(self.rejects(policy)).select("row_key").distinct()
        )
        return unwrap_documents(
            skew_safe_join(wrap_documents(docs), rejected_keys, "row_key", "anti")
        )

    def ablations(self, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
        """Return (rule, failing, regained, regained_words, always_with) for each rule in the policy.

        ``regained`` counts the additional documents the policy would keep without the rule.
        ``always_with`` is a bitmask of the other rules failed by every document that fails this one.
        Documents are pre-aggregated by failure bitmask. An empty ledger returns no rows.
        """
        failure_mask = col("failures").bitwiseAND(self.mask(policy)).alias("failures")
        totals_by_mask = self.entries.groupBy(failure_mask).agg(
            count("*").alias("documents"), F.sum("n_words").alias("words")
        )
        rule_flags = create_map(
            *(
                lit(item)
                for name in policy.rules
                for item in (name, 1 << self.bits[name])
            )
        )
        by_rule = totals_by_mask.select("*", explode(rule_flags).alias("rule", "flag"))
        fails_rule = col("failures").bitwiseAND(col("flag")) != 0
        is_only_failure = col("failures") == col("flag")
        other_failures = col("failures").bitwiseXOR(col("flag"))
        return by_rule.groupBy("rule").agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("failing"),
            F.sum(when(is_only_failure, col("documents")).otherwise(0)).alias(
                "regained"
            ),
            F.sum(when(is_only_failure, col("words")).otherwise(0)).alias(
                "regained_words"
            ),
            bit_and(when(fails_rule, other_failures)).alias("always_with"),
        )


def _compute_batch_metrics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        metrics = _compute_text_metrics(Texts.of(batch["text"]))
        key_cols = {name: batch[name] for name in ("doc_id", "row_key")}
        yield pa.record_batch(key_cols | {name: metrics[name] for name in MEASUREMENTS})


def _compute_text_metrics(texts: Texts) -> dict[str, np.ndarray]:
    data, in_word = texts.data, texts.non_space()
    starts, ends = find_mask_runs(in_word)

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, texts.starts, dtype=np.int32).astype(np.int64)

    is_letter = ((data | 32) - np.uint8(ord("a")) < 26) | (data >= 0xC3)
    return _compute_line_metrics(texts, starts, ends) | {
        "n_words": texts.count(starts),
        "word_chars": count_per_text(in_word & (data >> 6 != 2)),
        "n_symbols": count_per_text(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_repeat_words": texts.count(
            starts[_repeated_ngram_mask(texts, starts, ends)]
        ),
        "n_letter_words": texts.count(
            starts[np.logical_or.reduceat(is_letter, starts)]
        ),
        "n_capitals": count_per_text(data - np.uint8(ord("A")) < 26),
    }


def _repeated_ngram_mask(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    row_indices = offsets_to_row_indices(texts.bounds(starts))
    ngram_hashes = hash_ngrams(texts.hash_spans(starts, ends), REPEAT_WINDOW)
    ngram_starts = np.flatnonzero(
        row_indices[: len(ngram_hashes)] == row_indices[REPEAT_WINDOW - 1 :]
    )
    repeat_starts = ngram_starts[
        occurrence_counts(ngram_hashes[ngram_starts] ^ mix64(row_indices[ngram_starts]))
        > 1
    ]
    mask = np.zeros(len(starts), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeat_starts + offset] = True
    return mask


def _compute_line_metrics(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(texts.data == ord("\n"))
    word_offsets = np.searchsorted(starts, newlines)
    non_blank = np.flatnonzero(np.diff(word_offsets))
    line_starts = newlines[non_blank] + 1
    first_word = word_offsets[non_blank]
    last_word = word_offsets[non_blank + 1] - 1

    keys = texts.hash_spans(line_starts, newlines[non_blank + 1]) ^ mix64(
        offsets_to_row_indices(texts.bounds(line_starts))
    )
    order = np.argsort(keys)
    duplicate_starts = np.sort(line_starts[order[~run_start_mask(keys[order])]])

    def matches_any(
        markers: Sequence[str], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        encoded = Texts([marker.encode() for marker in markers])
        return np.isin(
            texts.hash_spans(starts, ends),
            encoded.hash_spans(encoded.starts, encoded.ends),
        )

    # Both ellipsis forms are three bytes in UTF-8.
    suffix_starts = np.maximum(starts[last_word], ends[last_word] - 3)
    return {
        "n_lines": texts.count(line_starts),
        "n_dup_lines": texts.count(duplicate_starts),
        "n_bullet_lines": texts.count(
            line_starts[matches_any(BULLETS, starts[first_word], ends[first_word])]
        ),
        "n_ellipsis_lines": texts.count(
            line_starts[matches_any(ELLIPSES, suffix_starts, ends[last_word])]
        ),
    }
