"""Jobs that profile the input data to check its quality and size a training run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spinrank.operators import profiles
from spinrank.operators.metrics import LIST_LENGTH
from spinrank.operators.pairs import aggregate_pairs, filter_valid_rows
from spinrank.runtime import releases_scratch
from spinrank.sources.tables import (
    TRAIN,
    filter_held_out,
    filter_split,
    read_split,
    read_splits,
    read_table,
)


@releases_scratch
def split_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's invalid rows, duplicate pairs, malformed IDs and uncataloged tracks."""
    catalog = read_table(spark, data_dir, "tracks")
    return profiles.build_quality_report(read_splits(spark, data_dir), catalog)


@releases_scratch
def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's size and density, and the shape of the shared user-by-track matrix."""
    return profiles.compute_matrix_shape(aggregate_pairs(read_splits(spark, data_dir)))


@releases_scratch
def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each held-out split involves users or tracks not seen in training."""
    raw_df = read_splits(spark, data_dir)
    return profiles.summarize_cold_start(
        aggregate_pairs(filter_held_out(raw_df)),
        filter_valid_rows(filter_split(raw_df, TRAIN)),
    )


@releases_scratch
def approx_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, track and pair counts per split and overall, in a single scan."""
    return profiles.estimate_distinct_counts(read_splits(spark, data_dir))


@releases_scratch
def approx_play_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    quantiles: Sequence[float] = (0.25, 0.5, 0.75, 0.9, 0.99)
) -> DataFrame:
    """Estimate play, history and listener count quantiles for choosing thresholds and damping."""
    return profiles.estimate_quantiles(
        aggregate_pairs(read_split(spark, data_dir, TRAIN)), quantiles
    )


@releases_scratch
def approx_most_listened(
    spark: SparkSession, data_dir: str, *, k: int = LIST_LENGTH
) -> DataFrame:
    """Estimate the top ``k`` tracks by listener count across the training data and play updates."""
    train = read_split(spark, data_dir, TRAIN)
    updates = read_table(spark, data_dir, "play_updates").select(train.columns)
    return profiles.estimate_top_tracks(train.unionByName(updates), k)
