"""A hot key with a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from spinrank.models import tiles
from spinrank.models.matrix import PlayMatrix
from spinrank.plans import preparation
from tests.helpers import get_executed_plan


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 701)
    return spark.range(3000).withColumn("key", key)


def get_max_partition_share(df, group_col=None) -> float:
    """Return the fraction of rows in the largest partition, or the largest ``group_col`` group."""
    row_counts = df.groupBy(group_col or spark_partition_id()).count().collect()
    return max(size for _, size in row_counts) / sum(size for _, size in row_counts)


@pytest.mark.parametrize(
    "hot, other", [("user_id", "track_id"), ("track_id", "user_id")]
)
def test_training_tiles_stay_balanced_with_a_hot_key(skewed, hot, other):
    pairs_df = skewed.selectExpr(
        f"string(key) AS {hot}", f"string(id) AS {other}", "1L AS plays"
    )
    assert (
        get_max_partition_share(tiles.assign_tiles(PlayMatrix.of(pairs_df), 8), "tile")
        < 1 / 5
    )


def test_cleaning_pushes_down_filters_and_pre_aggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(preparation.drop_low_counts(spark, small_dir))
    assert plan.count("Exchange") == 1 and "partial_sum" in plan
    assert "IsNotNull(user_id)" in plan.partition("PushedFilters")[2]
