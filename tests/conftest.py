"""Shared fixtures: the Spark session and the datasets for end-to-end query tests."""

from __future__ import annotations

import os
from contextlib import contextmanager, nullcontext
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from oddslake.operators.timeline import MIN_HOT_ROWS_SETTING
from oddslake.session import STARTUP_SETTINGS, configure
from oddslake.sources.store import Store
from tests.support.hostile import write_fuzz_tables
from tests.support.made_up import arrow_table, write_tables
from tests.support.results import executed_plan_nodes, sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.001,hostile-1" if "TEST_DATA_DIR" in os.environ else "hostile-1",
        help="comma-separated: folders under TEST_DATA_DIR, hostile-<seed> for made-up dirty tables, or empty",
    )


def pytest_generate_tests(metafunc):
    if "table_set" in metafunc.fixturenames:
        metafunc.parametrize(
            "table_set", metafunc.config.getoption("tables").split(","), scope="session"
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return configure(session)


@contextmanager
def _small_size_limits(spark):
    """Force large-table code paths on small tables: hot keys are split, and order books span many Arrow batches."""
    settings = {
        MIN_HOT_ROWS_SETTING: "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def tiny_slices(spark):
    with _small_size_limits(spark):
        yield


@pytest.fixture(scope="session")
def table_folder(spark, table_set, tmp_path_factory):
    if table_set == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    if table_set.startswith("hostile-"):
        return write_fuzz_tables(
            tmp_path_factory.mktemp("hostile"),
            seed=int(table_set.removeprefix("hostile-")),
        )
    return sample_folder(table_set)


@pytest.fixture(scope="session")
def table_settings(spark, table_set):
    return (
        partial(_small_size_limits, spark)
        if table_set.startswith("hostile-")
        else nullcontext
    )


@pytest.fixture
def data_dir(table_folder, table_settings):
    with table_settings():
        yield table_folder


@pytest.fixture
def make_store(spark, tmp_path_factory):
    """Return a factory that creates a store populated with the given rows per table."""
    return lambda **tables: Store(
        spark, write_tables(tmp_path_factory.mktemp("store"), **tables)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the `executed_plan_nodes` of every Parquet write during a test, including staged tables."""
    nodes = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        nodes.extend(executed_plan_nodes(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return nodes


@pytest.fixture
def make_table(spark):
    """Return a factory that creates a DataFrame with the named table's schema."""
    return lambda name, rows: spark.createDataFrame(arrow_table(name, rows))
