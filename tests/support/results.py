"""Helpers for comparing Spark, DuckDB and plain Python results as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.sql import DataFrame

from oddslake.sources.tables import LANDING_TABLES, MARKET_TABLES

INPUT_TABLES = (*LANDING_TABLES, *MARKET_TABLES, "quality_events")


def sample_folder(name: str) -> str:
    """A folder of sample tables. The test is skipped if there are none."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def plain(value):
    """Normalize a value so that it compares and hashes consistently across engines."""
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def rows(result, *columns) -> list[tuple]:
    """Collect normalized rows from a DataFrame or any iterable. For a DataFrame, optionally select `columns` first."""
    if isinstance(result, DataFrame):
        result = (
            (result.selectExpr(*columns) if columns else result).toArrow().to_pylist()
        )
    return [plain(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same rows, including duplicates, in any order. Floats use a small tolerance."""
    actual_counts = Counter(rows(actual))
    expected_counts = Counter(rows(expected))

    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    def is_close(a, b):
        return a == b or (
            isinstance(a, float)
            and b is not None
            and math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-13)
        )

    extra, missing = (
        sorted(diff.elements(), key=non_float_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    mismatches = [
        (a, b)
        for a, b in zip(extra, missing)
        if len(a) != len(b) or not all(map(is_close, a, b))
    ]
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra, e.g. {extra[:2]}; {len(missing)} missing, e.g. {missing[:2]}"
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[0]}"


def executed_plan_nodes(df: DataFrame) -> list[tuple[str, set[str], dict[str, int]]]:
    """Run a query and return the name, output columns and metrics of each node in the executed plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            stack.append(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
            continue
        metrics = {
            pair._1(): pair._2().value() for pair in _scala_to_list(node.metrics())
        }
        nodes.append(
            (
                name.strip(),
                {column.name() for column in _scala_to_list(node.output())},
                metrics,
            )
        )
        stack += _scala_to_list(node.children())
    return nodes


def _scala_to_list(collection) -> list:
    scala_seq = collection.toSeq()
    return [scala_seq.apply(index) for index in range(scala_seq.size())]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and return the total number of rows written by shuffles whose output includes `column`."""
    shuffle_metrics = [
        metrics
        for name, output, metrics in executed_plan_nodes(df)
        if name == "Exchange" and column in output
    ]
    return sum(metrics["shuffleRecordsWritten"] for metrics in shuffle_metrics)


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in an in-memory DuckDB database with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection.execute(sql)
