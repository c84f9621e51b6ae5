"""Data profiling for the splits: quality, size and distributions, exact or sketch-based."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from spinrank.functions.columns import zero_filled
from spinrank.operators import pairs as pair_ops
from spinrank.operators.encoding import KINDS, TRACK, USER
from spinrank.operators.pairs import PAIR_KEYS, REJECTION_REASONS
from spinrank.operators.skew import star_join
from spinrank.sources.tables import SPLITS

# Patterns for well-formed ids. Unlike $, \z rejects a trailing newline.
USER_ID_PATTERN = r"\A[0-9a-f]{40}\z"
TRACK_ID_PATTERN = r"\ATR[A-Z0-9]{16}\z"

# Sketches have 2^14 slots, for a standard error of 0.8%.
SKETCH_BITS = 14
QUANTILE_ACCURACY = 10_000


def _aggregate_by_split(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate by split, emitting a row of zeros for any empty split."""
    splits = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(SPLITS)))
    )
    padded = rows.unionByName(splits.toDF("split"), allowMissingColumns=True)
    totals = padded.groupBy("split").agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    return totals.select("split", *map(zero_filled, aggregates))


def _explode_ids() -> Column:
    """Unpivot each pair into two (kind, id) rows, so one aggregation covers users and tracks."""
    return expr(f"stack(2, '{USER}', user_id, '{TRACK}', track_id) AS (kind, id)")


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def build_quality_report(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count invalid rows by reason, duplicate pairs, malformed ids and uncataloged tracks.

    Returns one row per split.
    """
    reason = col("reason")
    row_counts = _aggregate_by_split(
        rows.withColumn("reason", coalesce(pair_ops.rejection_reason(), lit("valid"))),
        total_rows=count(reason),
        **{
            f"{name}_rows": count_if(reason == name)
            for name in (*REJECTION_REASONS, "valid")
        },
    )
    id_stats = (
        pair_ops.aggregate_pairs(rows, count("*").alias("reports"))
        .select("split", "reports", _explode_ids())
        .groupBy("split", "kind", "id")
        .agg(count("*").alias("pairs"), count_if(col("reports") > 1).alias("repeated"))
    )
    cataloged = catalog.selectExpr(
        f"'{TRACK}' AS kind", "track_id AS id", "true AS cataloged"
    )
    id_counts = _aggregate_by_split(
        id_stats.join(cataloged, ["kind", "id"], "left"),
        pairs=F.sum(when(_is_kind(USER), col("pairs"))),
        repeated_pairs=F.sum(when(_is_kind(USER), col("repeated"))),
        odd_users=count_if(_is_kind(USER) & ~col("id").rlike(USER_ID_PATTERN)),
        odd_tracks=count_if(_is_kind(TRACK) & ~col("id").rlike(TRACK_ID_PATTERN)),
        uncataloged_tracks=count_if(_is_kind(TRACK) & col("cataloged").isNull()),
    )
    return row_counts.join(id_counts, "split")


def compute_matrix_shape(pairs: DataFrame) -> DataFrame:
    """Compute each split's pair, user and track counts, and its density in the combined matrix."""
    id_stats = (
        pairs.select("split", _explode_ids())
        .groupBy("kind", "id")
        .agg(*[count_if(col("split") == split).alias(split) for split in SPLITS])
    )
    split_sizes = [
        struct(
            lit(split).alias("split"),
            coalesce(F.sum(when(_is_kind(USER), col(split))), lit(0)).alias("pairs"),
            *[
                count_if(_is_kind(kind) & (col(split) > 0)).alias(f"{kind}s")
                for kind in KINDS
            ],
        )
        for split in SPLITS
    ]
    shape = [count_if(_is_kind(kind)).alias(f"n_{kind}s") for kind in KINDS]
    totals = id_stats.agg(array(*split_sizes).alias("sizes"), *shape)
    density = try_divide("pairs", col("n_users").cast("double") * col("n_tracks"))
    return totals.select(inline("sizes"), "n_users", "n_tracks").withColumn(
        "density", density
    )


def summarize_cold_start(held_out: DataFrame, train_rows: DataFrame) -> DataFrame:
    """Count held-out pairs, plays, users and tracks by whether each id was seen in training."""
    dimensions = [
        (train_rows.select(key).distinct().withColumn(f"known_{kind}", lit(True)), key)
        for kind, key in zip(KINDS, PAIR_KEYS)
    ]
    flagged = star_join(held_out, dimensions, "left")
    group_cols = ["split", "known_user", "known_track"]
    id_stats = (
        flagged.fillna(False)
        .select(*group_cols, "plays", _explode_ids())
        .groupBy(*group_cols, "kind", "id")
        .agg(count("*").alias("pairs"), F.sum("plays").alias("plays"))
    )
    return id_stats.groupBy(*group_cols).agg(
        *[
            F.sum(when(_is_kind(USER), col(name))).alias(name)
            for name in ("pairs", "plays")
        ],
        *[count_if(_is_kind(kind)).alias(f"{kind}s") for kind in KINDS],
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Estimate distinct users, tracks and pairs for each split and for 'all'.

    Takes one scan and shuffles only sketches. A theta sketch keeps the lowest hashes it has seen,
    so the result is unaffected by duplicates or row order.
    """
    keys = {"users": ["user_id"], "tracks": ["track_id"], "pairs": PAIR_KEYS}
    sketches = [
        theta_sketch_agg(xxhash64(*keys[name]), SKETCH_BITS).alias(name)
        for name in keys
    ]
    by_split = (
        pair_ops.filter_valid_rows(rows)
        .groupBy("split")
        .agg(count("*").alias("rows"), *sketches)
    )

    def build_summary(label: str, condition: Column) -> Column:
        unions = {
            name: theta_union_agg(when(condition, col(name)), SKETCH_BITS)
            for name in keys
        }
        return struct(
            lit(label).alias("split"),
            coalesce(F.sum(when(condition, col("rows"))), lit(0)).alias("valid_rows"),
            *[
                theta_sketch_estimate(union).alias(name)
                for name, union in unions.items()
            ],
        )

    summaries = [build_summary(split, col("split") == split) for split in SPLITS]
    summaries.append(build_summary("all", lit(True)))
    return by_split.agg(array(*summaries).alias("lines")).select(inline("lines"))


def estimate_quantiles(pairs: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Estimate quantiles of plays per pair, tracks per user and users per track.

    Returns (measure, quantile, n, value) rows.
    """
    measures = {
        "plays_per_pair": pairs.select(col("plays").alias("value")),
        "tracks_per_user": pairs.groupBy("user_id").agg(count("plays").alias("value")),
        "users_per_track": pairs.groupBy("track_id").agg(count("plays").alias("value")),
    }
    probabilities = lit([float(quantile) for quantile in quantiles])
    estimates = percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
        "found"
    )
    summaries = [
        values.agg(lit(name).alias("measure"), count("*").alias("n"), estimates)
        for name, values in measures.items()
    ]
    return (
        reduce(DataFrame.unionByName, summaries)
        .select("*", posexplode(probabilities).alias("at", "quantile"))
        .select("measure", "quantile", "n", get("found", "at").alias("value"))
    )


def estimate_top_tracks(rows: DataFrame, k: int) -> DataFrame:
    """Estimate the top ``k`` tracks by distinct listeners, using a HyperLogLog sketch per track.

    Only sketches are shuffled, and even a popular track's sketch is at most a few kilobytes.
    """
    listeners = hll_sketch_estimate(hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS))
    listener_counts = (
        pair_ops.filter_valid_rows(rows)
        .groupBy("track_id")
        .agg(listeners.alias("listeners"))
    )
    top_tracks = listener_counts.orderBy(desc("listeners"), "track_id").limit(k)
    entry = struct((-col("listeners")).alias("order"), "track_id", "listeners")
    ranking = top_tracks.agg(sort_array(collect_list(entry)).alias("chart"))
    entries = ranking.select(posexplode("chart").alias("at", "entry"))
    return entries.select(
        (col("at") + 1).alias("rank"), "entry.track_id", "entry.listeners"
    )
