"""Helpers shared by the batch jobs."""

import logging
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinrank.files import ID_WRITE_OPTIONS
from spinrank.operators.pairs import (
    PAIR_KEYS,
    pairs_by_user,
    aggregate_pairs_for_users,
    assert_no_leakage,
    aggregate_pairs,
)
from spinrank.runtime import map_concurrently, materialize
from spinrank.sources import snapshots
from spinrank.sources.records import records_to_dataframe
from spinrank.sources.tables import HELD_OUT_SPLITS, TRAIN, read_split

log = logging.getLogger(__name__)


def read_pairs(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read one split and aggregate it to (user_id, track_id, plays)."""
    return aggregate_pairs(read_split(spark, data_dir, split))


def read_partitioned_pairs(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Like ``read_pairs``, but partitioned for writing, or for grouping or joining on either id."""
    return pairs_by_user(read_split(spark, data_dir, split))


def read_user_histories(
    spark: SparkSession, data_dir: str, users: DataFrame
) -> DataFrame:
    """Read the training pairs of ``users``, filtering out other users before aggregating."""
    return aggregate_pairs_for_users(read_split(spark, data_dir, TRAIN), users)


def materialize_pairs(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> list[DataFrame]:
    """Materialize the pairs of each split, for jobs that read them more than once."""

    def materialize_split(split: str) -> DataFrame:
        return materialize(
            read_partitioned_pairs(spark, data_dir, split), options=ID_WRITE_OPTIONS
        )

    return map_concurrently(spark, materialize_split, splits)


def quarantine_leaked_pairs(
    held_out: DataFrame, train: DataFrame, folder: str, strict: bool
) -> tuple[DataFrame, dict[str, int]]:
    """Return the held-out pairs absent from training, and the number of leaked pairs per split.

    Leaked pairs are written to ``<folder>/quarantine``. With ``strict``, any leak raises an error.
    """
    train_pairs = train.select(*PAIR_KEYS, col("plays").alias("train_plays"))
    joined = materialize(held_out.join(train_pairs, PAIR_KEYS, "left"))
    is_leaked = col("train_plays").isNotNull()
    leaked_pairs = snapshots.publish_table(
        f"{folder}/quarantine", "leaked_pairs", joined.filter(is_leaked)
    )
    if strict:
        assert_no_leakage(leaked_pairs)
    leak_counts = dict(leaked_pairs.groupBy("split").count().collect())
    if leak_counts:
        log.warning(
            "held-out pairs that also stand in training were set aside: %s", leak_counts
        )
    return joined.filter(~is_leaked).select(held_out.columns), leak_counts


def fill_missing_held_out_splits(summary: DataFrame, *count_cols: str) -> DataFrame:
    """Add a row for each missing held-out split, with 0 in ``count_cols`` and null elsewhere."""
    splits = records_to_dataframe(
        summary.sparkSession, [{"split": s} for s in HELD_OUT_SPLITS], "split string"
    )
    return splits.join(summary, "split", "left").fillna(0, list(count_cols))


def publish_results(
    spark: SparkSession,
    folder: str,
    records: Iterable[Mapping],
    schema: str,
    **properties,
) -> DataFrame:
    """Write an experiment's result records to ``<folder>/results`` and return the written rows."""
    results = records_to_dataframe(spark, records, schema).coalesce(1)
    return snapshots.publish_table(
        f"{folder}/results", "results", results, properties=properties
    )
