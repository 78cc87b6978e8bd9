"""Test helpers for building and comparing DataFrames and querying a data directory with DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from riskloom.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import create_local_dataframe, table_path


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a schema string such as ``"id bigint, name string"``."""
    return create_local_dataframe(
        spark, rows, dict(field.split() for field in schema.split(", "))
    )


def column(df: DataFrame, name: str, order: str = "row_id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config options. On exit they are reset to their defaults, not their previous values."""
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows ``shuffled`` and ``written`` by stages started inside the block."""
    sc = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = int(str(sc.dagScheduler().nextStageId()))
    yield counts
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, int(str(sc.dagScheduler().nextStageId()))):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = sc.statusStore().lastStageAttempt(stage_id)
            counts.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = conn.execute(sql)
        return [field[0] for field in result.description], result.fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert actual_df.columns == columns, f"{actual_df.columns} != {columns}"
    assert_same_rows(actual_df.collect(), expected)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, list | tuple) and isinstance(wanted, list | tuple):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return actual == wanted
