"""Deliver a stream's records to a job in arrival order, regardless of file landing order and batch boundaries.

Spark advances each source independently, by file modification time. A batch may therefore contain frames whose market
is discovered by a page that has not been ingested yet, or a file whose neighbour was excluded by the batch size limit.
Each batch has a *watermark*, the arrival number up to which no record can be missing. It is bounded by

* the highest arrival number of each source, unless that source has been idle for longer than its timeout, and
* the first arrival number in any file that has landed but has not been ingested.

Records above the watermark are buffered by reference: their files are tracked and re-read once the watermark reaches
them. Late records, which land behind the watermark, are delivered immediately and the job decides how to handle them.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from oddslake.operators.keyed import union_by_name, summarize
from oddslake.sources.files import Folder, TempFolder
from oddslake.sources.store import Store
from oddslake.streaming.runtime import Landed, each_batch, stream_checkpoint_path

_MIN_WATERMARK = -(2**63) - 1
_WATERMARK_FILE = "front.json"


class _SourceFile(NamedTuple):
    """An ingested source file, with its modification time and its `first` and `last` arrival numbers, if any."""

    source_no: int
    path: str
    landed_ms: int
    first: int | None
    last: int | None


class _WatermarkState(NamedTuple):
    """A batch's watermark (`mark`), highest arrival number per source (`reached`) and ingested `files` still tracked."""

    mark: int
    reached: list[int]
    files: list[_SourceFile]


def arrival_ordered_writer(
    store: Store, name: str, sources: Sequence[Landed], handler: Callable[..., object]
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each source's records up to the watermark, then the batch number.

    Sources without an `arrival_no` are passed through unbuffered. A retried batch receives the same records, and a
    batch with no records ready is skipped. Landed files must stay in place until their records have been delivered.
    """
    streams = [
        source.stream().selectExpr(
            "*",
            f"{source_no} AS source_no",
            "_metadata.file_path AS path",
            "unix_millis(_metadata.file_modification_time) AS landed_ms",
        )
        for source_no, source in enumerate(sources)
    ]
    buffer = _ReorderBuffer(
        Folder(store.spark, f"{stream_checkpoint_path(store, name)}/ordering"), sources
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if ready_dfs := buffer.due(batch_df, batch_no):
            handler(*ready_dfs, batch_no)

    return each_batch(
        store, name, union_by_name([*streams, *buffer.wake_up_calls()]), process_batch
    )


class _ReorderBuffer:
    """Buffer a stream's records until the watermark reaches them. State is checkpointed before a batch is handled."""

    def __init__(self, folder: Folder, sources: Sequence[Landed]) -> None:
        self._spark = sources[0].spark
        self._folder = folder
        self._sources = sources
        self._ordered = [
            source_no
            for source_no, source in enumerate(sources)
            if "arrival_no" in source.columns
        ]
        self._heard = dict.fromkeys(self._ordered, time.monotonic())
        self._saved: dict[int, TempFolder] = {}

    def wake_up_calls(self) -> list[DataFrame]:
        """Return a trigger stream if sources can block each other, so draining can start a batch without new data."""
        if len(self._ordered) < 2:
            return []
        trigger_folder = Folder(self._spark, f"{self._folder.path}/calls")
        trigger_folder.create()
        if any(
            self._sources[source_no].patience_seconds == 0
            for source_no in self._ordered
        ):
            trigger_folder.write_text(uuid.uuid4().hex, "drain")
        return [self._spark.readStream.text(trigger_folder.path)]

    def due(self, batch_df: DataFrame, batch_no: int) -> list[DataFrame]:
        """Return each source's new and buffered records that are ready, or an empty list if there are none."""
        before = self._load(batch_no - 1) or _WatermarkState(
            _MIN_WATERMARK, [_MIN_WATERMARK] * len(self._sources), []
        )
        current = self._load(batch_no) or self._save(
            batch_no, self._advanced(before, batch_df)
        )
        new_files = set(current.files) - set(before.files)
        released_files = [
            file
            for file in self._waiting(before)
            if max(file.first, before.mark + 1) <= current.mark
        ]
        if not released_files and all(
            file.first is not None and file.first > current.mark for file in new_files
        ):
            return []

        def get_ready_records(source_no: int, source: Landed) -> DataFrame:
            df = batch_df.filter(f"source_no = {source_no}").select(*source.columns)
            if paths := [
                unquote(file.path)
                for file in released_files
                if file.source_no == source_no
            ]:
                df = df.union(
                    source.read(*paths).filter(f"arrival_no >= {before.mark + 1}")
                )
            return (
                df.filter(f"arrival_no <= {current.mark}")
                if source_no in self._ordered
                else df
            )

        return [
            get_ready_records(source_no, source)
            for source_no, source in enumerate(self._sources)
        ]

    def _advanced(
        self, before: _WatermarkState, batch_df: DataFrame
    ) -> _WatermarkState:
        ranges_df = summarize(
            batch_df,
            ["source_no", "path", "landed_ms"],
            first="min(arrival_no)",
            last="max(arrival_no)",
        )
        new_files = [
            _SourceFile(*row)
            for row in ranges_df.collect()
            if row.source_no is not None
        ]
        max_arrivals = list(before.reached)
        for file in new_files:
            if file.last is not None:
                max_arrivals[file.source_no] = max(
                    max_arrivals[file.source_no], file.last
                )
                self._heard[file.source_no] = time.monotonic()
        active_max_arrivals = [
            max_arrivals[source_no]
            for source_no, last_seen in self._heard.items()
            if time.monotonic() - last_seen < self._sources[source_no].patience_seconds
        ]
        files = [*before.files, *new_files]
        latest_landed_ms = {
            file.source_no: file.landed_ms
            for file in sorted(files, key=lambda file: file.landed_ms)
        }
        latest_files = [
            file for file in files if file.landed_ms == latest_landed_ms[file.source_no]
        ]
        watermark = max(
            before.mark, min(active_max_arrivals, default=max(max_arrivals))
        )
        if watermark > before.mark:
            backlog_df = union_by_name(
                self._backlog(source_no, latest_files) for source_no in self._ordered
            )
            missing_df = backlog_df.filter(
                f"arrival_no BETWEEN {before.mark + 1} AND {watermark}"
            ).agg(F.min("arrival_no"))
            watermark = (
                watermark
                if (first_missing := missing_df.first()[0]) is None
                else first_missing - 1
            )
        return _WatermarkState(
            watermark,
            max_arrivals,
            list({*self._waiting(before), *latest_files, *new_files}),
        )

    def _backlog(self, source_no: int, latest_files: list[_SourceFile]) -> DataFrame:
        """Return the arrival numbers in a source's unprocessed files that are no older than its latest ingested ones."""
        source_files = [file for file in latest_files if file.source_no == source_no]
        is_newer = expr(
            f"_metadata.file_modification_time >= timestamp_millis({source_files[0].landed_ms if source_files else 0})"
        )
        is_ingested = col("_metadata.file_path").isin(
            [file.path for file in source_files]
        )
        return (
            self._sources[source_no]
            .read()
            .filter(is_newer & ~is_ingested)
            .select("arrival_no")
        )

    @staticmethod
    def _waiting(state: _WatermarkState) -> list[_SourceFile]:
        return [
            file
            for file in state.files
            if file.last is not None and file.last > state.mark
        ]

    def _load(self, batch_no: int) -> _WatermarkState | None:
        for name in self._folder.names():
            if name.startswith(f"{batch_no}-") and self._folder.exists(
                f"{name}/{_WATERMARK_FILE}"
            ):
                watermark, max_arrivals, files = json.loads(
                    self._folder.read_text(f"{name}/{_WATERMARK_FILE}")
                )
                return _WatermarkState(
                    watermark, max_arrivals, [_SourceFile(*file) for file in files]
                )
        return None

    def _save(self, batch_no: int, state: _WatermarkState) -> _WatermarkState:
        """Checkpoint a batch's state. Only the last two states are needed, so older ones from this run are deleted."""
        folder = self._saved[batch_no] = TempFolder(
            self._spark, f"{self._folder.path}/{batch_no}-{uuid.uuid4().hex}"
        )
        folder.keep()
        folder.write_text(_WATERMARK_FILE, json.dumps(state))
        if stale_folder := self._saved.pop(batch_no - 2, None):
            stale_folder.discard()
        return state
