"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A staged table is read back from shared storage, so losing an executor recomputes at most one step, and
expensive work such as JSON decoding runs once regardless of how many downstream steps use the result.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from oddslake.session import is_local
from oddslake.sources.files import TempFolder

_application_folders: WeakKeyDictionary[SparkContext, TempFolder] = WeakKeyDictionary()
_application_lock = threading.Lock()
_scoped_folder: ContextVar[TempFolder | None] = ContextVar("block_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="oddslake-"))
    return sc.getCheckpointDir()


def _create_scratch_folder(spark: SparkSession) -> TempFolder:
    return TempFolder(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/oddslake-{uuid.uuid4().hex}"
    )


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, scoped to the enclosing `short_lived` block or otherwise to the application."""
    folder = _scoped_folder.get()
    if folder is None:
        with _application_lock:
            if spark.sparkContext not in _application_folders:
                _application_folders[spark.sparkContext] = _create_scratch_folder(spark)
            folder = _application_folders[spark.sparkContext]
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so long-running services do not fill the checkpoint directory."""
    folder = _create_scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


def stage(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame to Parquet and read it back, truncating lineage and giving Spark a known size."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stage")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
