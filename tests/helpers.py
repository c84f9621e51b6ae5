"""Test helpers for comparing results, recording calls and injecting failures."""

import itertools
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


class Stopped(Exception):
    """Raised to simulate a killed job."""


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns except floats and lists, so rounding errors cannot reorder rows."""
    inexact_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        field.name
        for field in table.schema
        if not any(check(field.type) for check in inexact_checks)
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use ``tolerance``."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert left.value_lengths() == right.value_lengths(), name
            left, right = left.flatten(), right.flatten()
        if pa.types.is_timestamp(left.type):
            left = left.cast(pa.int64())
            right = right.cast(pa.int64())
        assert left.type == right.type, (name, left.type, right.type)
        assert left.is_null() == right.is_null(), name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left, right, tolerance, tolerance / 100, err_msg=name
            )
        else:
            assert left == right, name


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"the plan holds a {operator}"


def fail_on_call(monkeypatch, target: object, name: str, call_number: int) -> None:
    """Patch ``target.name`` to raise Stopped on call ``call_number``, simulating a killed job."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stopped(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def record_calls(monkeypatch, target: object, name: str) -> list[tuple]:
    """Spy on ``target.name`` and return a list that records each call's positional arguments."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls
