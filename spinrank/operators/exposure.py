"""Exposure metrics: how recommendations are distributed over the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    try_divide,
    zeroifnull,
)

from spinrank.operators.skew import star_join
from spinrank.runtime import materialize


def compute_exposure_metrics(
    entries: DataFrame, catalog: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute coverage, popularity bias and Gini per algorithm from deduplicated ``entries``.

    The Gini coefficient normally requires sorting all tracks by exposure. It is computed from a
    histogram of tracks per exposure instead, which has fewer than sqrt(2n) bins for n entries.
    """
    catalog_size = catalog.count()
    exposure = col("exposure")
    tracks = col("tracks")
    listeners = pairs.groupBy("track_id").agg(count("*").alias("listeners"))
    cataloged = catalog.select("track_id", lit(True).alias("cataloged"))
    exposures = entries.groupBy("algorithm", "track_id").agg(
        count("*").alias("exposure")
    )
    dimensions = [(listeners, "track_id"), (cataloged, "track_id")]
    histogram = (
        star_join(materialize(exposures), dimensions, "left")
        .groupBy("algorithm", "exposure")
        .agg(
            count("cataloged").alias("tracks"),
            count("*").alias("listed"),
            F.sum("listeners").alias("listeners"),
        )
    )
    num_above = (
        F.sum(tracks).over(Window.partitionBy("algorithm").orderBy(exposure.desc()))
        - tracks
    )
    # In the sum of pairwise differences, a track's exposure is added once per less exposed track
    # and subtracted once per more exposed track.
    gini_weight = catalog_size - tracks - 2 * num_above
    summary = (
        histogram.withColumn(
            "differences", (exposure * tracks).cast("decimal(19,0)") * gini_weight
        )
        .groupBy("algorithm")
        .agg(
            F.sum(exposure * col("listed")).alias("entries"),
            F.sum(exposure * tracks).alias("cataloged"),
            F.sum(exposure.cast("double") * zeroifnull("listeners")).alias("listeners"),
            F.sum(tracks).alias("covered_tracks"),
            F.sum("differences").cast("double").alias("differences"),
        )
    )
    user_counts = entries.groupBy("algorithm").agg(
        count_distinct("user_id").alias("users")
    )
    return user_counts.join(summary, "algorithm").select(
        "algorithm",
        "users",
        "entries",
        (col("entries") - col("cataloged")).alias("uncataloged_entries"),
        (col("listeners") / col("entries")).alias("mean_listeners"),
        "covered_tracks",
        try_divide("covered_tracks", lit(catalog_size)).alias("coverage"),
        try_divide("differences", col("cataloged") * float(catalog_size)).alias("gini"),
    )
