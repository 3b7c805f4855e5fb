"""Read landed files as streams, run streaming queries against a store, and replay recorded traffic."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from oddslake.operators.keyed import union_by_name
from oddslake.session import spread, run_concurrently
from oddslake.sources.scratch import scratch_path, short_lived
from oddslake.sources.store import Store
from oddslake.sources.tables import LANDING_TABLES

BATCH_BYTES_PER_CORE = 32 << 20
IDLE_TIMEOUT_SECONDS = 600

# Small row groups let a batch be decoded by more tasks than it has files.
_LANDING_ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class Landed:
    """A streaming source for the Parquet files that land in `<folder>/<name>.parquet/`.

    Attributes:
        max_bytes: Maximum input size of a micro-batch, which limits how much a failure reprocesses when catching up
            after an outage. A batch always includes at least one file. Defaults to 32 MB per cluster core.
        patience_seconds: Idle timeout, or how long other sources wait for this one while it has no new data. With 0,
            the landed files are treated as the complete input, which drains the stream.
    """

    spark: SparkSession
    folder: str
    name: str
    max_bytes: int | None = None
    patience_seconds: float = IDLE_TIMEOUT_SECONDS

    @property
    def columns(self) -> list[str]:
        """The column names of the table."""
        return list(LANDING_TABLES[self.name].types)

    def stream(self) -> DataFrame:
        """Read the files as a streaming DataFrame, oldest first."""
        max_bytes = (
            self.max_bytes
            or BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        reader = self.spark.readStream.schema(LANDING_TABLES[self.name].ddl).option(
            "maxBytesPerTrigger", max_bytes
        )
        return reader.parquet(f"{self.folder}/{self.name}.parquet")

    def read(self, *files: str) -> DataFrame:
        """Read the given files, or all landed files by default, as a batch DataFrame."""
        paths = files or [f"{self.folder}/{self.name}.parquet"]
        return self.spark.read.schema(LANDING_TABLES[self.name].ddl).parquet(*paths)


def stream_checkpoint_path(store: Store, name: str) -> str:
    """Return the checkpoint location of the named stream."""
    return f"{store.root}/_streams/{name}"


def each_batch(
    store: Store,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Return a writer that calls `handler` on every micro-batch and checkpoints to the store under the given name.

    Spark retries unfinished batches, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        with short_lived(store.spark):
            handler(batch_df, batch_no)

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", stream_checkpoint_path(store, name)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data in micro-batches, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def run_until_stopped(writer: DataStreamWriter, stop_event: threading.Event) -> None:
    """Start a stream from its checkpoint and run it until `stop_event` is set. Query failures are propagated."""
    query = writer.start()
    try:
        while not stop_event.is_set() and not query.awaitTermination(1):
            continue
    finally:
        query.stop()


def replay_batches(
    recorded_tables: Mapping[str, DataFrame], num_batches: int
) -> Iterator[list[Landed]]:
    """Write recorded tables to a landing folder one arrival range at a time, yielding the sources after each range.

    A table's first column is its arrival sequence number, and tables that share that column are split at the same
    boundaries. Call `run_available_now` on a job in every iteration to stop and restart it between ranges. The
    sources of the last iteration drain the stream.
    """
    spark = next(iter(recorded_tables.values())).sparkSession
    folder = scratch_path(spark, "landing")
    bounds = {}
    for order_col in {df.columns[0] for df in recorded_tables.values()}:
        arrivals_df = union_by_name(
            df.select(order_col)
            for df in recorded_tables.values()
            if df.columns[0] == order_col
        )
        quantiles = arrivals_df.approxQuantile(
            order_col, [n / num_batches for n in range(1, num_batches)], 0.01
        ) or [0] * (num_batches - 1)
        bounds[order_col] = [None, *map(int, quantiles), None]

    def write_batch(name: str, batch_no: int) -> None:
        df = recorded_tables[name]
        order_col = recorded_tables[name].columns[0]
        low, high = bounds[order_col][batch_no : batch_no + 2]
        df = df if low is None else df.filter(f"{order_col} > {low}")
        df = df if high is None else df.filter(f"{order_col} <= {high}")
        writer = (
            spread(df, order_col)
            .write.mode("append")
            .option("parquet.block.size", _LANDING_ROW_GROUP_BYTES)
        )
        writer.parquet(f"{folder}/{name}.parquet")

    for batch_no in range(num_batches):
        run_concurrently(
            spark, *(partial(write_batch, name, batch_no) for name in recorded_tables)
        )
        yield [
            Landed(
                spark,
                folder,
                name,
                patience_seconds=math.inf if batch_no + 1 < num_batches else 0,
            )
            for name in recorded_tables
        ]
