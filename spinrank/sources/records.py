"""Convert result records, such as per-model metrics, to a DataFrame."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create one row per record. Missing fields are null; fields not in ``schema`` are dropped."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)
