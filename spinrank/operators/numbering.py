"""Distributed row numbering that never sorts a whole table or hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from spinrank.operators.skew import skew_join
from spinrank.runtime import materialize

# monotonically_increasing_id() stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 0 and return them with the row count. ``order_by`` must have no ties.

    Range partitions are sorted and numbered in parallel, then offset by the sizes of the preceding
    partitions. They are materialized in between because Spark resamples range bounds on each run.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    numbered = with_ids.withColumn(
        output_col, offset + col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    )
    return numbered, sum(sizes.values())


def number_rows_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    hot_filter: Column | None,
) -> DataFrame:
    """Number the rows of each key from 1, sorted by ``order_by``. Keys must not be null.

    ``hot_filter``, from ``build_hot_key_filter``, matches the groups too large for a window. Those
    rows are numbered globally, then rebased on the first row number of their group.
    """
    window_row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    if hot_filter is None:
        return df.withColumn(output_col, window_row_number)
    numbered, _ = number_rows(df.filter(hot_filter), [*keys, *order_by], output_col)
    group_offsets = materialize(
        numbered.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    )
    row_number = (col(output_col) - col("_first") + 1).cast("int").alias(output_col)
    hot_df = skew_join(numbered, group_offsets, keys).select(*df.columns, row_number)
    return (
        df.filter(~hot_filter)
        .withColumn(output_col, window_row_number)
        .unionByName(hot_df)
    )
