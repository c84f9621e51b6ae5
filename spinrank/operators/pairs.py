"""Validate raw rows and aggregate them into pairs: one row per user and track, with total plays.

Ids are opaque and compared byte by byte. They are never trimmed or case-folded, and the empty
string is a valid id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from spinrank.operators.skew import (
    aggregate_by_key,
    build_hot_key_filter,
    is_below_broadcast_threshold,
    skew_join,
)
from spinrank.sources.tables import TEST, TRAIN, VALIDATION

PAIR_KEYS = ["user_id", "track_id"]
NULL_USER, NULL_TRACK, BAD_COUNT = REJECTION_REASONS = (
    "null_user",
    "null_track",
    "bad_count",
)


class LeakageError(ValueError):
    """Raised when held-out pairs also appear in the training data."""


def is_valid() -> Column:
    """Match rows with both ids and a positive count. Simple enough for predicate pushdown."""
    return (
        col("user_id").isNotNull() & col("track_id").isNotNull() & (col("count") >= 1)
    )


def rejection_reason() -> Column:
    """Return the first reason a row fails validation, or null for a valid row."""
    return (
        when(col("user_id").isNull(), NULL_USER)
        .when(col("track_id").isNull(), NULL_TRACK)
        .when(col("count").isNull() | (col("count") < 1), BAD_COUNT)
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(is_valid())


def filter_rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the invalid rows, each with its rejection ``reason``."""
    return rows.withColumn("reason", rejection_reason()).filter(
        col("reason").isNotNull()
    )


def aggregate_pairs(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Sum the valid rows' counts into ``plays`` per user and track, and per split if present."""
    keys = ["split", *PAIR_KEYS] if "split" in rows.columns else PAIR_KEYS
    return (
        filter_valid_rows(rows)
        .groupBy(*keys)
        .agg(F.sum("count").alias("plays"), *aggregates)
    )


def pairs_by_user(rows: DataFrame) -> DataFrame:
    """Run ``aggregate_pairs`` on materialized rows, clustering large outputs by user.

    The user id makes up most of a pair's bytes, and runs of the same id compress well in files and
    later shuffles.
    """

    def aggregate_and_sort(df: DataFrame) -> DataFrame:
        return aggregate_pairs(df).sortWithinPartitions("user_id")

    return aggregate_by_key(
        filter_valid_rows(rows), ["user_id"], aggregate_and_sort, rows.count()
    )


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct valid updates. Duplicates of an update are identical in every column."""
    return filter_valid_rows(updates).distinct()


def filter_by_min_plays(pairs: DataFrame, min_plays: int) -> DataFrame:
    """Drop pairs below ``min_plays``. The threshold applies to a pair's total, not to raw rows."""
    return pairs.filter(col("plays") >= min_plays)


def confidence(alpha: float) -> Column:
    """Return a pair's confidence weight in the training loss."""
    return 1.0 + float(alpha) * col("plays")


def users_of(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null user ids."""
    return rows.select("user_id").dropna().distinct()


def filter_by_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows of the given users. ``users`` has one row per user and can be any size."""
    return skew_join(rows, users.select("user_id"), "user_id", "left_semi").select(
        rows.columns
    )


def aggregate_pairs_for_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate materialized rows into pairs for ``users``, filtering and summing in one shuffle.

    Only hot user keys are salted, which costs them a second shuffle.
    """
    rows = filter_valid_rows(rows)
    users = users.select("user_id")
    hot_filter = (
        None
        if is_below_broadcast_threshold(users)
        else build_hot_key_filter(rows, ["user_id"])
    )
    if hot_filter is None:
        return aggregate_pairs(rows.join(users, "user_id", "left_semi"))
    non_hot_pairs = aggregate_pairs(
        rows.filter(~hot_filter).join(users, "user_id", "left_semi")
    )
    return non_hot_pairs.unionByName(
        aggregate_pairs(
            filter_by_users(rows.filter(hot_filter), users.filter(hot_filter))
        )
    )


def find_users_in_all_splits(rows: DataFrame, *splits: str) -> DataFrame:
    """Return the users with at least one row in each of ``splits``."""
    flags = [bool_or(col("split") == split).alias(split) for split in splits]
    return (
        rows.groupBy("user_id")
        .agg(*flags)
        .filter(" AND ".join(splits))
        .select("user_id")
    )


def compute_user_activity(pairs: DataFrame) -> DataFrame:
    """Count each user's pairs per split.

    ``overlap`` flags users with both training and validation pairs, who can be used for tuning.
    """
    count_cols = {TRAIN: "train_pairs", VALIDATION: "valid_pairs", TEST: "test_pairs"}
    counts = [
        count_if(col("split") == split).alias(name)
        for split, name in count_cols.items()
    ]
    overlap = (col("train_pairs") > 0) & (col("valid_pairs") > 0)
    return pairs.groupBy("user_id").agg(*counts).withColumn("overlap", overlap)


def find_leaked_pairs(held_out: DataFrame, train: DataFrame) -> DataFrame:
    """Return the held-out pairs that also appear in training, with the plays from both sides."""
    leaks = held_out.join(train.withColumnRenamed("plays", "train_plays"), PAIR_KEYS)
    return leaks.select(
        "split", *PAIR_KEYS, "train_plays", col("plays").alias("heldout_plays")
    )


def assert_no_leakage(leaks: DataFrame) -> None:
    """Raise a LeakageError unless ``leaks`` is empty."""
    leak_counts = sorted(leaks.groupBy("split").count().collect())
    if leak_counts:
        details = ", ".join(f"{count} in {split}" for split, count in leak_counts)
        raise LeakageError(f"held-out pairs also stand in training: {details}")
