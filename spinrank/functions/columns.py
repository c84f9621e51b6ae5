"""Column expressions shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    rint,
    sqrt,
    transform,
    unix_micros,
    xxhash64,
    zip_with,
)

# Scores equal to this many decimal places tie, so that summation order cannot change a ranking.
TIE_DECIMALS = 9
DEFAULT_SEED = 42


def rounded_sort_key(score: Column, decimals: int | None = TIE_DECIMALS) -> Column:
    """Return a sort key for ``score`` rounded to ``decimals`` places. None disables rounding."""
    return score if decimals is None else rint(score * 10.0**decimals)


def dot(left: Column | str, right: Column | str) -> Column:
    """Compute the dot product of two numeric arrays in double precision."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def norm(vector: Column | str) -> Column:
    """Compute the L2 norm of a numeric array."""
    return sqrt(dot(vector, vector))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp).cast("decimal(19,0)")
    return date_from_unix_date(floor(micros / 86_400_000_000).cast("int"))


def random_key(seed: int, namespace: str, *key_cols: Column) -> Column:
    """Return a uniform 64-bit hash of the seed, the namespace and the key columns.

    Unlike ``rand()``, it is deterministic across task retries and independent of input order.
    """
    # xxhash64 skips nulls, so without the flags (null, "a") and ("a", null) would collide.
    null_flags = [column.isNull() for column in key_cols]
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols, *null_flags)


def random_vector(seed: int, length: int, *key_cols: Column) -> Column:
    """Return ``length`` deterministic pseudorandom values, uniform between -0.5 and 0.5."""
    return transform(
        array_repeat(random_key(seed, "vector", *key_cols), length),
        lambda key, dimension: xxhash64(key, dimension) / 2.0**64,
    )


def zero_filled(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)
