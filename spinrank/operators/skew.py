"""Hot key detection, and skew-resistant joins and aggregations."""

import math
import re
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from spinrank.files import Location
from spinrank.runtime import get_shuffle_partitions, task_slots

# A key with more rows than this is considered hot and is spread across several tasks.
HOT_KEY_ROWS = 100_000
# Only the most frequent keys are tracked. Any other key has under 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Hot keys are detected from a sample. Sampling affects only partitioning, never the result.
SAMPLED_ROWS_PER_HOT_KEY = 200
# Target number of rows per task for aggregations that barely reduce the row count.
ROWS_PER_TASK = 1_000_000
# Maximum number of narrow rows to broadcast, regardless of table size.
MAX_BROADCAST_KEYS = 500_000


def _hash_keys(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that int and bigint join keys produce the same hash."""
    return xxhash64(*[col(key).cast("string") for key in keys])


def _estimate_hot_key_sizes(
    rows: DataFrame, *key_sets: Sequence[str]
) -> list[dict[int, float]]:
    """Return {key hash: estimated row count} for the hottest keys of each key set, in one pass."""
    if not key_sets:
        return []
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    sampled = rows.select(*{key for keys in key_sets for key in keys}).sample(
        fraction, seed=0
    )
    hashes = sampled.select(
        posexplode(array(*map(_hash_keys, key_sets))).alias("set", "key")
    )
    sizes = hashes.groupBy("set", "key").agg((F.count("*") / fraction).alias("rows"))
    hot_keys = sizes.filter(col("rows") > HOT_KEY_ROWS).orderBy(desc("rows"))
    top_keys = hot_keys.take(MAX_HOT_KEYS * len(key_sets))
    return [
        {key: count for set_idx, key, count in top_keys if set_idx == i}
        for i in range(len(key_sets))
    ]


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching all hot keys in ``rows``, or None if none are hot."""
    (hot_keys,) = _estimate_hot_key_sizes(rows, keys)
    if len(hot_keys) == MAX_HOT_KEYS:
        return lit(True)
    return _hash_keys(keys).isin(list(hot_keys)) if hot_keys else None


def aggregate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[DataFrame], DataFrame],
    size: int,
) -> DataFrame:
    """Apply ``agg_func`` to about ``size`` rows that form tiny groups, each within one key.

    Map-side aggregation would hold a whole input split in memory for almost no reduction, so it
    is used only for hot keys. Other rows are first repartitioned by ``keys`` into partitions of
    bounded size.
    """
    if size <= ROWS_PER_TASK:
        return agg_func(rows)
    num_partitions = max(task_slots(rows.sparkSession), math.ceil(size / ROWS_PER_TASK))
    if (is_hot := build_hot_key_filter(rows, keys)) is None:
        return agg_func(rows.repartition(num_partitions, *keys))
    non_hot_result = agg_func(rows.filter(~is_hot).repartition(num_partitions, *keys))
    return non_hot_result.unionByName(agg_func(rows.filter(is_hot)))


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``facts.join(dimension, keys, how)``, handling skewed join keys in ``facts``.

    ``dimension`` must have few rows per key, and ``how`` must be inner, left, semi or anti. Spark
    broadcasts a small dimension automatically. Otherwise the hottest keys are salted, and their
    dimension rows are replicated once per salt. Adaptive query execution handles any remaining
    skew.
    """
    return star_join(facts, [(dimension, keys)], how)


def star_join(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str | Sequence[str]]],
    how: str = "inner",
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``skew_join`` to each (dimension, keys) in turn, detecting hot keys once in ``facts``.

    If ``facts`` is expensive to compute, pass a materialized DataFrame with the same key
    distribution as ``keyed_like`` to detect hot keys from it instead.
    """
    joins = [
        (df, (keys,) if isinstance(keys, str) else tuple(keys))
        for df, keys in dimensions
    ]
    shuffle_keys = [keys for df, keys in joins if not is_below_broadcast_threshold(df)]
    hot_keys_by_join = dict(
        zip(shuffle_keys, _estimate_hot_key_sizes(keyed_like or facts, *shuffle_keys))
    )
    for dimension, keys in joins:
        if not (hot_keys := hot_keys_by_join.get(keys)):
            facts = facts.join(dimension, list(keys), how)
            continue
        num_salts = _get_salt_count(
            _hash_keys(keys), hot_keys, get_shuffle_partitions(facts.sparkSession)
        )
        # The partition id spreads duplicate rows. Unlike rand(), it is stable across task retries.
        salt = pmod(
            F.hash(spark_partition_id(), *_get_hashable_columns(facts)), num_salts
        )
        replicated = dimension.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        facts = (
            facts.withColumn("_salt", salt)
            .join(replicated, [*keys, "_salt"], how)
            .drop("_salt")
        )
    return facts


def join_by_popularity(
    facts: DataFrame, dimension: DataFrame, key: str, weight_col: str
) -> DataFrame:
    """Inner join two materialized tables and drop ``weight_col``.

    ``dimension`` has one narrow row per key, and ``weight_col`` holds that key's approximate fact
    row count. The most frequent keys are broadcast, so only long-tail fact rows are shuffled.
    """
    if (
        is_below_broadcast_threshold(dimension)
        or dimension.count() <= MAX_BROADCAST_KEYS
    ):
        return facts.join(broadcast(dimension.drop(weight_col)), key)
    # Safe to collect: counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    weights, key_counts = zip(
        *sorted(dimension.groupBy(weight_col).count().collect(), reverse=True)
    )
    threshold = next(
        weight
        for weight, total in zip(weights, accumulate(key_counts))
        if total > MAX_BROADCAST_KEYS
    )
    head = dimension.filter(col(weight_col) > threshold).drop(weight_col)
    tail = dimension.filter(col(weight_col) <= threshold).drop(weight_col)
    unmatched = facts.join(broadcast(head.select(key)), key, "left_anti")
    return facts.join(broadcast(head), key).unionByName(skew_join(unmatched, tail, key))


def _get_hashable_columns(rows: DataFrame) -> list[str]:
    """Return the columns with no map or variant type at any depth, since those cannot be hashed."""
    return [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def _get_salt_count(
    key_hash: Column, hot_keys: dict[int, float], num_partitions: int
) -> Column:
    """Return the salt count for each row's key. Several salts per task even out hash imbalance."""
    salt_counts = {
        key: 8 * min(num_partitions, math.ceil(count / HOT_KEY_ROWS))
        for key, count in hot_keys.items()
    }
    entries = ", ".join(f"{key}L, {count}" for key, count in salt_counts.items())
    return when(
        key_hash.isin(list(salt_counts)), expr(f"map({entries})")[key_hash]
    ).otherwise(1)


def is_below_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the total input file size of ``df`` is within the broadcast threshold."""
    spark = df.sparkSession
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", threshold).groups()
    threshold_bytes = int(number) * 1024 ** " kmgtp".index(unit or " ")
    file_sizes = (Location.of_uri(spark, file).size() for file in df.inputFiles())
    return all(total <= threshold_bytes for total in accumulate(file_sizes, initial=0))
