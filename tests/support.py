"""Helpers for building small tables and for comparing results with their reference SQL."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from touchline.definitions import load_sql_definition
from touchline.sources.tables import table_path


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor such as ``sf0.01``.

    Skips the test if ``TEST_DATA_DIR`` is not set.
    """
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = str(path / "*.parquet" if path.is_dir() else path)
            connection.read_parquet(file_pattern).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query and return its rows as dicts."""
    return run_sql(load_sql_definition(name), data_dir).to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        both_timestamps = pa.types.is_timestamp(
            actual_field.type
        ) and pa.types.is_timestamp(expected_field.type)
        assert both_timestamps or actual_field.type == expected_field.type, (
            actual_field,
            expected_field,
        )
    actual_rows = _to_tuples(actual)
    expected_rows = _to_tuples(expected)
    if not any(map(pa.types.is_floating, actual.schema.types)):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
        return

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=non_float_key),
        sorted(expected_rows, key=non_float_key),
        strict=True,
    ):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, abs_tol=1e-9)
            )
            assert a == b or is_close, (actual_row, expected_row)


def assert_matches_reference(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of the reference SQL query ``name``."""
    assert_tables_equal(df.toArrow(), run_sql(load_sql_definition(name), data_dir))


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows into a multiset of plain tuples."""
    return Counter(map(tuple, df.collect()))


def to_multiset(rows: Iterable[tuple]) -> Counter:
    """Convert expected rows to a multiset for comparison with ``collect_row_counts``."""
    return Counter(rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Make small tables use the same code paths as large ones: many partitions, shuffle joins, no broadcasts.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 5,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
