"""Jobs that map ids to contiguous integer indices and convert the splits to sparse matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinrank.operators.encoding import IdIndex, append_new_ids
from spinrank.operators.pairs import PAIR_KEYS, pairs_by_user, filter_valid_rows
from spinrank.runtime import materialize, resolve_output_folder, releases_scratch
from spinrank.sources import snapshots
from spinrank.sources.origins import record_origin, validate_origin
from spinrank.sources.tables import (
    TRAIN,
    filter_split,
    read_split,
    read_splits,
    read_table,
)


def _build_and_save_training_index(train: DataFrame, folder: str) -> IdIndex:
    return IdIndex.by_frequency(materialize(train.select(PAIR_KEYS).distinct())).save(
        folder
    )


@releases_scratch
def index_by_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save an id index of the training users and tracks, most frequent first."""
    folder = resolve_output_folder(spark, out_dir, "index_by_frequency")
    train = filter_valid_rows(read_split(spark, data_dir, TRAIN))
    index = _build_and_save_training_index(train, folder)
    record_origin(folder, train)
    return index.rows()


@releases_scratch
def apply_index(
    spark: SparkSession, data_dir: str, *, index_dir: str | None = None
) -> DataFrame:
    """Encode all splits with the training id index, dropping pairs with an unknown id.

    The index is loaded from ``index_dir`` if given, and otherwise built from the training split.
    """
    pairs = materialize(pairs_by_user(read_splits(spark, data_dir)))
    if index_dir:
        index = IdIndex.load(spark, index_dir)
    else:
        index = IdIndex.by_frequency(filter_split(pairs, TRAIN))
    return index.encode(pairs).select(
        "split", *PAIR_KEYS, "user_idx", "track_idx", "plays"
    )


@releases_scratch
def index_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a user and track id index shared by all three splits, ordered by id."""
    return (
        IdIndex.by_id(filter_valid_rows(read_splits(spark, data_dir)))
        .rows()
        .drop("pairs")
    )


@releases_scratch
def extend_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new users and tracks from the updates to the index, preserving existing indices.

    If ``out_dir`` has no index yet, one is first built from the training split and saved there.
    An index built from a different training split is rejected.
    """
    folder = resolve_output_folder(spark, out_dir, "extend_index")
    train = filter_valid_rows(read_split(spark, data_dir, TRAIN))
    validate_origin(folder, train)
    if snapshots.get_latest_snapshot(spark, folder) is None:
        _build_and_save_training_index(train, folder)
    index = append_new_ids(
        folder, filter_valid_rows(read_table(spark, data_dir, "play_updates"))
    )
    return index.rows().select("kind", "id", "idx", (col("pairs") == 0).alias("is_new"))


@releases_scratch
def interaction_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the splits as sparse matrices, along with their shared user and track id index.

    Each entry has a binary ``label`` and a ``plays`` count, so one table serves as both the binary
    and the count matrix.
    """
    pairs = materialize(pairs_by_user(read_splits(spark, data_dir)))
    index = IdIndex.by_id(pairs)
    label = lit(1.0).alias("label")
    entries = index.encode(pairs).select(
        "split", "user_idx", "track_idx", label, "plays"
    )
    folder = resolve_output_folder(spark, out_dir, "interaction_matrix")
    tables = {"cells": entries, **index.tables()}
    return snapshots.publish(folder, tables, partition_by="split").read("cells")
