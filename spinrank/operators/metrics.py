"""Ranking metrics.

Every metric depends only on the positions of a user's held-out tracks in their list. The metrics
therefore take only those hits, so a model never has to write out the misses, which make up nearly
all of a list.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from spinrank.functions.columns import zero_filled
from spinrank.operators.lists import RankedLists
from spinrank.operators.numbering import number_rows_by_key
from spinrank.operators.pairs import PAIR_KEYS
from spinrank.operators.skew import build_hot_key_filter, skew_join
from spinrank.runtime import materialize

# Recommendation list length. Precision and binary NDCG use only the first CUTOFF positions.
LIST_LENGTH = 500
CUTOFF = 20
MAX_BROADCAST_MEANS = 10_000


def count_ground_truth(truth: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the held-out pairs per user."""
    return truth.groupBy(*group_cols, "user_id").agg(count("*").alias("truth_size"))


@dataclass(frozen=True)
class Scorecard:
    """Recommendation lists joined to held-out pairs, keyed by the ``groups`` columns and user.

    ``audience`` has one row per evaluated list, with its user's ``truth_size``. ``hits`` has one
    row per held-out pair found in a list, with its ``position`` and ``plays``. ``hot`` is the hot
    key filter, as in RankedLists. Each metric method returns ``audience`` with added columns, which
    are 0 for lists with no hits.
    """

    audience: DataFrame
    hits: DataFrame
    groups: Sequence[str]
    hot: Column | None = None

    @classmethod
    def of_lists(cls, lists: RankedLists, truth: DataFrame) -> "Scorecard":
        """Build a scorecard for the lists whose user has pairs in ``truth``."""
        evaluated_lists = lists.owners.join(count_ground_truth(truth), "user_id")
        return cls(
            evaluated_lists,
            lists.entries.join(truth, PAIR_KEYS),
            ["algorithm"],
            lists.hot,
        )

    @property
    def keys(self) -> list[str]:
        return [*self.groups, "user_id"]

    def _totals(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        totals = df.groupBy(*self.keys).agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        joined = self.audience.join(totals, self.keys, "left")
        return joined.withColumns({name: zero_filled(name) for name in aggregates})

    def binary_metrics(self, cutoff: int = CUTOFF) -> DataFrame:
        """Add hits, precision and ndcg at ``cutoff``, and average_precision over the whole list.

        Precision divides by the cutoff and average precision by the ground truth size, regardless
        of list length. These definitions match Spark's RankingMetrics.
        """
        position = col("position")
        totals = self._totals(
            number_rows_by_key(
                self.hits, self.keys, ["position"], "hit_number", self.hot
            ),
            hits=count_if(position <= cutoff),
            dcg=F.sum(when(position <= cutoff, 1 / log2(position + 1))),
            precision_sum=F.sum(col("hit_number") / position),
        )
        ideal_positions = sequence(lit(1), least("truth_size", lit(cutoff)))
        idcg = aggregate(
            ideal_positions, lit(0.0), lambda acc, pos: acc + 1 / log2(pos + 1)
        )
        metrics = {
            "precision": col("hits") / cutoff,
            "ndcg": col("dcg") / idcg,
            "average_precision": col("precision_sum") / col("truth_size"),
        }
        return totals.withColumns(metrics).drop("dcg", "precision_sum")

    def graded_metrics(self, idcg_df: DataFrame) -> DataFrame:
        """Add hits, dcg, ideal_dcg and ndcg over the whole list, using plays as gains.

        ``idcg_df`` is the result of ``compute_ideal_dcg`` on the held-out pairs.
        """
        totals = self._totals(
            self.hits, hits=count("*"), dcg=F.sum(_discounted_plays())
        )
        return totals.join(idcg_df, "user_id").withColumn(
            "ndcg", col("dcg") / col("ideal_dcg")
        )

    def summary(self, cutoff: int = CUTOFF) -> DataFrame:
        """Return the mean binary metrics per group."""
        return (
            self.binary_metrics(cutoff).groupBy(*self.groups).agg(*metric_means(cutoff))
        )


def metric_means(cutoff: int = CUTOFF) -> list[Column]:
    """Aggregate ``binary_metrics`` into users, map, ndcg_at_<cutoff> and precision_at_<cutoff>."""
    return [
        count("*").alias("users"),
        avg("average_precision").alias("map"),
        avg("ndcg").alias(f"ndcg_at_{cutoff}"),
        avg("precision").alias(f"precision_at_{cutoff}"),
    ]


def means_schema(cutoff: int = CUTOFF, prefix: str = "") -> str:
    """Return the DDL for the three mean columns of ``metric_means``, for a results table schema."""
    names = ["map", f"ndcg_at_{cutoff}", f"precision_at_{cutoff}"]
    return ", ".join(f"{prefix}{name} double" for name in names)


def _discounted_plays() -> Column:
    """Apply the original DCG discount (Järvelin and Kekäläinen, 2002) to plays.

    Positions 1 and 2 are not discounted.
    """
    return col("plays") / greatest(lit(1.0), log2("position"))


def compute_ideal_dcg(truth: DataFrame) -> DataFrame:
    """Compute each user's ``ideal_dcg``, ranking all their held-out tracks by descending plays."""
    order_by = [desc("plays"), "track_id"]
    hot_filter = build_hot_key_filter(truth, ["user_id"])
    ideal_lists = number_rows_by_key(
        truth, ["user_id"], order_by, "position", hot_filter
    )
    return ideal_lists.groupBy("user_id").agg(
        F.sum(_discounted_plays()).alias("ideal_dcg")
    )


def compute_list_precision(entries: DataFrame, truth: DataFrame) -> DataFrame:
    """Compute list_length, hits and precision for each list whose user has ground truth."""
    counts = (
        entries.join(truth, PAIR_KEYS, "left")
        .groupBy("algorithm", "user_id")
        .agg(count("*").alias("list_length"), count("plays").alias("hits"))
    )
    matched = counts.join(count_ground_truth(truth), "user_id", "left_semi").select(
        counts.columns
    )
    return matched.withColumn("precision", col("hits") / col("list_length"))


def with_algorithm_mean(scores: DataFrame, metric: str, output_col: str) -> DataFrame:
    """Add the per-algorithm mean of ``metric`` to every row as ``output_col``.

    A window would send all of an algorithm's users to one task, so the means are joined back
    instead: with a broadcast join if there are few of them, otherwise with a salted join.
    """
    scores = materialize(scores)
    means = scores.groupBy("algorithm").agg(avg(metric).alias(output_col))
    collected_means = means.limit(MAX_BROADCAST_MEANS + 1).toArrow()
    if len(collected_means) > MAX_BROADCAST_MEANS:
        return skew_join(scores, means, "algorithm").select(*scores.columns, output_col)
    means = broadcast(scores.sparkSession.createDataFrame(collected_means))
    return scores.join(means, "algorithm").select(*scores.columns, output_col)


def paired_differences(scores: DataFrame, cutoff: int) -> DataFrame:
    """Compare the precision of each pair of algorithms on the users they have in common.

    ``scores`` holds (algorithm, user_id, hits). Users with the same outcome under every algorithm
    are pre-aggregated before the algorithms are paired, and all sums are exact integers.
    """
    outcome = sort_array(collect_list(struct("algorithm", "hits"))).alias("outcome")
    outcome_counts = scores.groupBy("user_id").agg(outcome).groupBy("outcome").count()
    subsequent = F.slice("outcome", col("at") + 2, size("outcome"))
    paired = outcome_counts.select(
        "*", posexplode("outcome").alias("at", "a")
    ).withColumn("b", explode(subsequent))
    diff = col("a.hits") - col("b.hits")
    weight = col("count")
    sums = paired.groupBy(
        col("a.algorithm").alias("algorithm_a"), col("b.algorithm").alias("algorithm_b")
    ).agg(
        F.sum(weight).alias("users"),
        F.sum(when(diff > 0, weight).otherwise(0)).alias("wins"),
        F.sum(when(diff == 0, weight).otherwise(0)).alias("ties"),
        F.sum(when(diff < 0, weight).otherwise(0)).alias("losses"),
        F.sum(weight * diff).cast("decimal(18,0)").alias("gaps"),
        F.sum(weight * diff * diff).cast("decimal(18,0)").alias("squares"),
    )
    num_users = col("users")
    diff_sum = col("gaps")
    variance_numerator = (num_users * col("squares") - diff_sum * diff_sum).cast(
        "double"
    )
    return sums.withColumns(
        {
            "mean_difference": diff_sum.cast("double") / (num_users * cutoff),
            "standard_error": sqrt(try_divide(variance_numerator, num_users - 1))
            / (num_users * cutoff),
        }
    ).drop("gaps", "squares")
