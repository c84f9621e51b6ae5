"""Jobs that validate raw play data and turn it into clean training input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from spinrank.operators import pairs as pair_ops
from spinrank.operators.pairs import PAIR_KEYS, aggregate_pairs
from spinrank.runtime import materialize, resolve_output_folder, releases_scratch
from spinrank.sources import snapshots
from spinrank.sources.tables import (
    CLEAN_PAIRS,
    TRAIN,
    VALIDATION,
    SplitLayout,
    filter_held_out,
    filter_split,
    read_split,
    read_splits,
)


@releases_scratch
def load_splits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = "plays",
    user_column: str = "user_id",
    item_column: str = "track_id",
    rating_column: str = "count",
) -> DataFrame:
    """Validate the three raw splits and write them as one clean table of user-track pairs.

    The table is partitioned by split. Rejected rows are written to a ``quarantine`` table with
    their split and rejection reason. Other jobs accept ``out_dir`` as their input folder.
    """
    layout = SplitLayout(prefix, user_column, item_column, rating_column)
    raw_df = read_splits(spark, data_dir, layout=layout)
    tables = {
        CLEAN_PAIRS: aggregate_pairs(raw_df, count("*").alias("source_rows")),
        "quarantine": pair_ops.filter_rejected_rows(raw_df),
    }
    folder = resolve_output_folder(spark, out_dir, "load_splits")
    return snapshots.publish(folder, tables, partition_by="split").read(CLEAN_PAIRS)


@releases_scratch
def canonical_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    split: str = TRAIN,
    prefix: str = "plays",
    user_column: str = "user_id",
    item_column: str = "track_id",
    rating_column: str = "count",
) -> DataFrame:
    """Return one split's valid rows with canonical column names, without aggregating duplicates."""
    layout = SplitLayout(prefix, user_column, item_column, rating_column)
    valid_df = pair_ops.filter_valid_rows(read_split(spark, data_dir, split, layout))
    return valid_df.select(*PAIR_KEYS, col("count").alias("plays"))


@releases_scratch
def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw rows of the three splits, labelling each row with its split."""
    return read_splits(spark, data_dir)


@releases_scratch
def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users of each split, for sampling or generating recommendations."""
    return (
        pair_ops.filter_valid_rows(read_splits(spark, data_dir))
        .select("split", "user_id")
        .distinct()
    )


@releases_scratch
def overlap_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's pairs per split and flag users present in both training and validation."""
    return pair_ops.compute_user_activity(aggregate_pairs(read_splits(spark, data_dir)))


@releases_scratch
def split_leakage(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Find held-out pairs that also appear in training. With ``strict``, raise if any exist."""
    pairs = aggregate_pairs(read_splits(spark, data_dir))
    leaked_pairs = pair_ops.find_leaked_pairs(
        filter_held_out(pairs), filter_split(pairs, TRAIN)
    )
    if strict:
        leaked_pairs = materialize(leaked_pairs)
        pair_ops.assert_no_leakage(leaked_pairs)
    return leaked_pairs


@releases_scratch
def filter_to_users(
    spark: SparkSession, data_dir: str, *, users_from: str = VALIDATION
) -> DataFrame:
    """Filter the raw training rows to users who appear in the ``users_from`` split."""
    users = pair_ops.users_of(read_split(spark, data_dir, users_from))
    return pair_ops.filter_by_users(read_split(spark, data_dir, TRAIN), users)


@releases_scratch
def drop_low_counts(
    spark: SparkSession, data_dir: str, *, min_plays: int = 2
) -> DataFrame:
    """Remove weak feedback by keeping only training pairs with at least ``min_plays`` plays."""
    return pair_ops.filter_by_min_plays(
        aggregate_pairs(read_split(spark, data_dir, TRAIN)), min_plays
    )


@releases_scratch
def confidence_weights(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.1
) -> DataFrame:
    """Add each training pair's confidence weight in the loss, 1 + alpha * plays."""
    pairs = aggregate_pairs(read_split(spark, data_dir, TRAIN))
    return pairs.withColumn("weight", pair_ops.confidence(alpha))
