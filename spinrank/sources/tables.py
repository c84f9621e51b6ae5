"""Input table schemas, and readers that validate against them."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spinrank.runtime import map_concurrently
from spinrank.sources import snapshots

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
HELD_OUT_SPLITS = (VALIDATION, TEST)
# The published table that holds the cleaned pairs of all three splits, partitioned by split.
CLEAN_PAIRS = "clean_pairs"

SCHEMAS = {
    "play_updates": """update_id bigint, user_id string, count bigint, track_id string,
        played_at timestamp, received_at timestamp""",
    "tracks": """track_id string, title string, artist_id string, artist_name string,
        album string, release_year int, duration double, tempo double, loudness double,
        timbre array<float>""",
    "track_tags": "track_id string, tag string, weight int",
    "user_factors": "user_id string, features array<float>, bias float",
    "track_factors": "track_id string, features array<float>, bias float",
    "rec_lists": "algorithm string, user_id string, track_id string, score double, rank int",
    "runs": """run_id bigint, sweep_id bigint, algorithm string,
        params struct<rank: int, reg: double, alpha: double, damping: double>,
        started_at timestamp, load_s double""",
    "run_scores": """run_id bigint, epoch int, valid_score double, test_score double,
        train_s double, logged_at timestamp""",
}

# Stored types that the Parquet reader widens to a declared type without loss.
NARROWER_TYPES = {"bigint": {"int", "smallint", "tinyint"}, "double": {"float"}}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


@dataclass(frozen=True)
class SplitLayout:
    """The table names (``<prefix>_<split>.parquet``) and column names of a source dataset."""

    prefix: str = "plays"
    user: str = "user_id"
    item: str = "track_id"
    rating: str = "count"

    def table(self, split: str) -> str:
        return f"{self.prefix}_{split}"

    @property
    def schema(self) -> str:
        return f"`{self.user}` string, `{self.rating}` bigint, `{self.item}` string"


STANDARD_LAYOUT = SplitLayout()


def validate_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise a SchemaError listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        column.name: column.dataType.simpleString() for column in actual_schema
    }
    errors = []
    for column in expected_schema:
        expected = column.dataType.simpleString()
        actual = actual_types.get(column.name)
        if actual is None:
            errors.append(f"column {column.name} is missing")
        elif actual != expected and actual not in NARROWER_TYPES.get(expected, ()):
            errors.append(f"column {column.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema.

    ``data_dir`` may also be the output folder of a job that published a table of that name.
    """
    expected_schema = StructType.fromDDL(schema or SCHEMAS[table])
    snapshot = snapshots.get_latest_snapshot(spark, data_dir)
    segments = snapshot.segments if snapshot else {}
    paths = [
        f"{data_dir}/{segment}" for segment in segments.get(table, [f"{table}.parquet"])
    ]
    validate_schema(table, spark.read.parquet(*paths).schema, expected_schema)
    return spark.read.schema(expected_schema).parquet(*paths)


def read_split(
    spark: SparkSession,
    data_dir: str,
    split: str,
    layout: SplitLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Read one split's rows as stored, with the columns named (user_id, count, track_id)."""
    snapshot = snapshots.get_latest_snapshot(spark, data_dir)
    if snapshot and CLEAN_PAIRS in snapshot.segments:
        pairs = filter_split(snapshot.read(CLEAN_PAIRS), split)
        return pairs.select("user_id", col("plays").alias("count"), "track_id")
    df = read_table(spark, data_dir, layout.table(split), layout.schema)
    # A redundant rename would prevent Spark from reusing a shuffle of these rows within one plan.
    column_names = ["user_id", "count", "track_id"]
    return df if df.columns == column_names else df.toDF(*column_names)


def read_splits(
    spark: SparkSession,
    data_dir: str,
    splits: Sequence[str] = SPLITS,
    layout: SplitLayout = STANDARD_LAYOUT,
) -> DataFrame:
    """Read and union several splits as (split, user_id, count, track_id)."""

    def read_labelled_split(split: str) -> DataFrame:
        return read_split(spark, data_dir, split, layout).select(
            lit(split).alias("split"), "*"
        )

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, read_labelled_split, splits)
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, without the ``split`` column."""
    return df.filter(col("split") == split).drop("split")


def filter_held_out(df: DataFrame) -> DataFrame:
    """Return the validation and test rows, keeping the ``split`` column."""
    return df.filter(col("split") != TRAIN)


def write_splits(df: DataFrame, out_dir: str) -> None:
    """Publish rows or pairs as one table per split, in the input layout that any job can read."""
    df = df.withColumnRenamed("plays", "count").select(
        "split", "user_id", "count", "track_id"
    )
    tables = {STANDARD_LAYOUT.table(split): filter_split(df, split) for split in SPLITS}
    snapshots.publish(out_dir, tables)
