"""Streaming grouped map in Python for large numbers of small groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinrank.llm.common.arrays import batch_by_weight

_BATCH_BYTES = 2**22


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's rows, sorted by ``order_by``, and return the rows it yields.

    Unlike ``applyInArrow``, this does not open an Arrow stream per group or buffer a whole group.
    """
    result_schema = ddl_to_arrow_schema(schema)
    get_key = itemgetter(*keys)

    def attach_size(row: dict) -> tuple[int, dict]:
        return (
            sum(
                len(value) if isinstance(value, bytes) else 64 for value in row.values()
            ),
            row,
        )

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            row for _, group in groupby(input_rows, get_key) for row in func(group)
        )
        for chunk in batch_by_weight(map(attach_size, results), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(chunk, result_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(map_partition, schema)
    )
