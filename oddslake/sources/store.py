"""Parquet table storage under a single root folder.

Every write creates a numbered *load* in its own folder and becomes visible only once committed (see `loads`). Loads
are immutable, so a job can read the table it is writing, and a failed write leaves the table unchanged. An empty
write leaves no files behind. Only one process may write to a table at a time. Small loads are compacted by a
separate job, `jobs.compaction`.

Reads of a fact table include the weeks listed in the archive manifest. Those weeks are read from their archive files,
and their rows in the already exported loads are skipped. Late rows for an archived week are visible once written.

A store can adopt existing data without copying it: a plain `<table>.parquet` in its folder, or the tables of
another folder, are treated as load 0.
"""

from __future__ import annotations

import json
import math
import threading
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession

from oddslake.functions.times import time_literal, week_start
from oddslake.operators.keyed import KeyFilter, union_by_name, summarize
from oddslake.session import configure
from oddslake.sources.files import Folder, TempFolder
from oddslake.sources.loads import ADOPTED, TableLayout, LoadFolders, place_of
from oddslake.sources.scratch import scratch_path
from oddslake.sources.tables import FACT_COLUMNS, FACT_TABLES, POSITION_COLUMNS, TABLES

_BASE_FILE = "_base.json"
_MANIFEST = "archive_manifest"
_MAX_TIME_RANGES = 16


class Store:
    """Reads and writes the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        """Open an existing store, or a folder of plain `<table>.parquet` files."""
        self.spark = configure(spark)
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        if not self._folder.exists():
            raise FileNotFoundError(f"No such folder: {root}")
        self._locks = {name: threading.RLock() for name in TABLES}
        self._loads = {name: LoadFolders(self._folder, name) for name in TABLES}
        self._manifest: tuple[set[str], list[Row]] = (set(), [])
        self._bases: dict[str, Store] = {}
        if self._folder.exists(_BASE_FILE):
            base_config = json.loads(self._folder.read_text(_BASE_FILE))
            self._bases = dict.fromkeys(
                base_config["tables"], Store(spark, base_config["root"])
            )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        base: str | None = None,
        adopt: Iterable[str] = TABLES,
    ) -> Store:
        """Open a store, creating it if needed. A new store inherits the `adopt` tables from `base`."""
        folder = Folder(spark, root)
        folder.create()
        base_folder = Folder(spark, root if base is None else base)
        if not base_folder.exists():
            raise FileNotFoundError(f"No such folder: {base}")
        if base_folder.path != folder.path and not (
            folder.names() or folder.exists(_BASE_FILE)
        ):
            folder.write_text(
                _BASE_FILE,
                json.dumps({"root": base_folder.path, "tables": [*adopt, _MANIFEST]}),
            )
        return cls(spark, root)

    def branch(self, adopt: Iterable[str] = TABLES) -> Store:
        """Create a scratch store that inherits this store's tables, so a job can run without modifying them."""
        return Store.create(
            self.spark, scratch_path(self.spark, "store"), self.root, adopt
        )

    def exists(self, name: str) -> bool:
        """Return whether a table has been written or adopted."""
        return self.layout(name) != TableLayout([ADOPTED]) or self._can_adopt(name)

    def is_laid_out(self, name: str) -> bool:
        """Return whether a table is stored entirely in this store's layout, with no rows read from an adopted source."""
        return ADOPTED not in self.layout(name).folders or not self._can_adopt(name)

    def loads(self, name: str) -> LoadFolders:
        """Return a table's load folders."""
        return self._loads[name]

    def layout(self, name: str) -> TableLayout:
        """Return a table's current layout: its active folders and last committed load."""
        return self._loads[name].layout()

    def read(self, name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read a table's current rows, including archived weeks. Return an empty DataFrame if it does not exist yet.

        If given, `key_filter` is applied at scan time, before revisions are deduplicated.
        """
        # Use one manifest snapshot for live and archived rows; otherwise a concurrently archived week could be missed.
        folders = self.layout(name).folders
        weeks = self._archived_weeks(name)
        archived_dfs = [
            key_filter.narrow(df) if key_filter else df
            for df in self._archive_files(name, weeks)
        ]
        return union_by_name(
            [
                self._current(name, folders, weeks, key_filter and key_filter.narrow),
                *archived_dfs,
            ]
        )

    def read_live(self, name: str, layout: TableLayout | None = None) -> DataFrame:
        """Read the live (unarchived) rows as of `layout`, which defaults to the current layout."""
        return self._current(
            name, (layout or self.layout(name)).folders, self._archived_weeks(name)
        )

    def read_archived(self, name: str) -> DataFrame:
        """Read only the archived rows."""
        return union_by_name(
            self._archive_files(name, self._archived_weeks(name)) or [self._empty(name)]
        )

    def read_own(self, name: str) -> DataFrame:
        """Read the live rows written to this store, excluding adopted rows."""
        return self.read_since(name, 0)

    def read_since(self, name: str, last_load: int | None) -> DataFrame:
        """Read the live rows written after `last_load`, compacted or not. Read the whole table if it is None."""
        if last_load is None:
            return self.read(name)
        folders = [
            folder
            for folder in self.layout(name).own_folders
            if place_of(folder)[0] > last_load
        ]
        return self._current(
            name,
            folders,
            self._archived_weeks(name),
            lambda df: df.filter(f"load > {last_load}"),
        )

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read the live rows in `folders`, including superseded revisions, with `load` and `file` columns."""
        scans = self._scans(
            name, folders, self._archived_weeks(name), "_metadata AS file"
        )
        return union_by_name(scans or [self._empty(name).selectExpr("*", "0 AS load")])

    def may_have_lost_rows(self, name: str, since: TableLayout) -> bool:
        """Return whether a revised table was replaced, compacted or had a key deleted. Only newer loads are read."""
        folders = self.layout(name).folders
        num_seen = len(since.folders)
        if folders[:num_seen] != since.folders:
            return True
        return (
            len(folders) > num_seen
            and not self.read_folders(name, folders[num_seen:])
            .filter("withdrawn")
            .isEmpty()
        )

    def read_around(self, name: str, rows: DataFrame, margin_us: int = 0) -> DataFrame:
        """Read a weekly table's rows within `margin_us` of any timestamp in `rows`. The result may be a superset.

        Partitions and row groups outside the time ranges are pruned. Computing the ranges triggers a Spark job
        that collects one row per week.
        """
        ts = TABLES[name].weekly_by
        bounds_df = summarize(
            rows,
            [week_start(ts)],
            low=f"min(unix_micros({ts}))",
            high=f"max(unix_micros({ts}))",
        )
        weeks = sorted(bounds_df.collect())
        step = max(1, math.ceil(len(weeks) / _MAX_TIME_RANGES))
        ranges = [
            (
                f"timestamp_micros({group[0].low - margin_us})",
                f"timestamp_micros({group[-1].high + margin_us})",
            )
            for group in (weeks[i : i + step] for i in range(0, len(weeks), step))
        ]
        week_filters = [
            f"week_start >= {week_start(low)} AND week_start <= {week_start(high)}"
            for low, high in ranges
        ]
        time_filters = [f"{ts} >= {low} AND {ts} <= {high}" for low, high in ranges]
        return (
            self.read(name)
            .filter(" OR ".join(week_filters) or "false")
            .filter(" OR ".join(time_filters) or "false")
        )

    def facts(self) -> DataFrame:
        """Union the three fact tables on their shared columns, adding a `table_name` column."""
        return union_by_name(
            self.read(name).selectExpr(f"'{name}' AS table_name", *FACT_COLUMNS)
            for name in FACT_TABLES
        )

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Write `rows` as the table's next load without checking for existing keys, and return the written rows."""
        return self._write(name, self.conform(name, rows))

    def append(
        self, name: str, rows: DataFrame, times_of: DataFrame | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not in the table yet, and return the written rows. `rows` must be unique by key.

        For a weekly table, the key lookup is limited to the time range of `rows`. If `rows` is expensive to compute,
        pass a cheaper DataFrame as `times_of`. It must cover all their timestamps and, if it has the column, all
        their `arrival_no` values. When rows are keyed by position and all arrived after the stored rows, the
        anti-join is skipped to avoid a shuffle.
        """
        table = TABLES[name]
        rows = self.conform(name, rows)
        with self._locks[name]:
            # Only rows written by this library have a position, so other rows cannot conflict on that key.
            may_conflict = (
                self._was_written(name)
                if table.key == POSITION_COLUMNS
                else table.key and self.exists(name)
            )
            if may_conflict:
                times_df = rows if times_of is None else times_of
                existing_df = (
                    self.read_around(name, times_df)
                    if table.weekly_by
                    else self.read(name)
                )
                if table.key != POSITION_COLUMNS or not _is_newer_than_stored(
                    times_df, existing_df
                ):
                    rows = rows.join(existing_df, list(table.key), "left_anti")
            return self._write(name, rows)

    def revise(
        self, name: str, rows: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `rows` into a revised table by key, and return the written rows. Other rows are unchanged.

        If `rows` supersedes a set of stored rows, pass that set as `replacing`. Only the differences are then
        written, and keys in `replacing` that are missing from `rows` are deleted with a `withdrawn` tombstone.
        """
        table = TABLES[name]
        if not table.revised:
            raise ValueError(
                f"Rows of {name} cannot be revised; append to it or replace it."
            )
        rows = self.conform(name, rows)
        if replacing is not None:
            old_df = self.conform(name, replacing).selectExpr(
                *table.key, "struct(*) AS old"
            )
            combined_df = union_by_name(
                [rows.selectExpr(*table.key, "struct(*) AS new"), old_df]
            )
            paired_df = summarize(
                combined_df,
                table.key,
                new="any_value(new, true)",
                old="any_value(old, true)",
            )
            changed_df = paired_df.filter("NOT new <=> old")
            rows = changed_df.selectExpr(
                "inline(array(coalesce(new, old)))", "new IS NULL AS withdrawn"
            )
        return self._write(name, rows)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's live rows with `rows`, and return the written rows. Archived weeks are preserved."""
        return self._write(name, self.conform(name, rows), replaces=True)

    def write_folder(
        self, name: str, folder: str, writer: DataFrameWriter
    ) -> TempFolder:
        """Write data to a new folder of a table. The folder is not visible to readers until it is committed."""
        output_folder = TempFolder(self.spark, f"{self.root}/{name}/{folder}")
        output_folder.keep()
        writer.mode("append").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(output_folder.path)
        return output_folder

    @staticmethod
    def conform(name: str, rows: DataFrame) -> DataFrame:
        """Cast `rows` to a table's schema, filling missing columns with nulls."""
        table = TABLES[name]
        input_columns = set(rows.columns)
        casts = [
            f"CAST({c if c in input_columns else 'NULL'} AS {dtype}) AS {c}"
            for c, dtype in table.types.items()
        ]
        rows = rows.selectExpr(*casts)
        return (
            rows.selectExpr("*", f"{week_start(table.weekly_by)} AS week_start")
            if table.weekly_by
            else rows
        )

    def _empty(self, name: str) -> DataFrame:
        return self.conform(name, self.spark.range(0).select().limit(0))

    def _can_adopt(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet") or (
            name in self._bases and self._bases[name].exists(name)
        )

    def _was_written(self, name: str) -> bool:
        return self.layout(name).last_load > 0 or (
            name in self._bases and self._bases[name]._was_written(name)
        )

    def _current(
        self,
        name: str,
        folders: list[str],
        archived_weeks: list[Row],
        prefilter: Callable | None = None,
    ) -> DataFrame:
        """Read the live rows in `folders`. For a revised table, keep the latest revision per key and drop tombstones."""
        table = TABLES[name]
        scans = self._scans(name, folders, archived_weeks)
        if not scans:
            return self._empty(name)
        df = prefilter(union_by_name(scans)) if prefilter else union_by_name(scans)
        if table.revised and max(len(scans), len(set(folders) - {ADOPTED})) > 1:
            df = get_latest_revisions(name, df)
        df = df.filter("withdrawn IS NOT TRUE") if table.revised else df
        return df.selectExpr(*table.types, *table.partitions)

    def _scans(
        self,
        name: str,
        folders: list[str],
        archived_weeks: list[Row],
        *extra_columns: str,
    ) -> list[DataFrame]:
        """Return one scan of live rows per folder type. `load` is a partition column, except in compacted files."""
        table = TABLES[name]
        root = f"{self.root}/{name}"
        scans = []
        week_ddl = ", week_start date" if table.weekly_by else ""

        def scan_folders(prefix: str, extra_ddl: str = "") -> DataFrame | None:
            paths = [
                f"{root}/{folder}" for folder in folders if folder.startswith(prefix)
            ]
            schema = f"{table.ddl}, withdrawn boolean, load int{extra_ddl}{week_ddl}"
            return (
                self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
                if paths
                else None
            )

        if (loads_df := scan_folders("load=")) is not None:
            scans.append(loads_df.selectExpr("*", *extra_columns))
        if (
            compacted_df := scan_folders("compacted=", ", compacted string")
        ) is not None:
            # A compacted folder's name encodes its last load, which allows partition pruning of archived weeks.
            live_df = _exclude_archived(
                compacted_df, archived_weeks, "int(substring_index(compacted, '.', 1))"
            )
            scans.append(live_df.selectExpr("* EXCEPT (compacted)", *extra_columns))
        if ADOPTED in folders and self._can_adopt(name):
            scans.append(
                self._read_adopted(name).selectExpr(
                    "*", "false AS withdrawn", "0 AS load"
                )
            )
        return [_exclude_archived(df, archived_weeks, "load") for df in scans]

    def _read_adopted(self, name: str) -> DataFrame:
        table = TABLES[name]
        if self._folder.exists(f"{name}.parquet"):
            df = self.spark.read.schema(table.ddl).parquet(
                f"{self.root}/{name}.parquet"
            )
            return (
                df.selectExpr("*", f"{week_start(table.weekly_by)} AS week_start")
                if table.weekly_by
                else df
            )
        df = self._bases[name].read_live(name)
        if "last_load" not in table.types:
            return df
        # The base store's load numbers do not apply here, nor do its manifest entries for tables that were not adopted.
        df = self.conform(name, df.drop("last_load"))
        return df.filter(df.table_name.isin(*self._bases)) if name == _MANIFEST else df

    def _archived_weeks(self, name: str) -> list[Row]:
        """Return a table's manifest entries, one per week. The manifest is cached until its files change."""
        if name not in FACT_TABLES or not self.exists(_MANIFEST):
            return []
        manifest_df = self.read(_MANIFEST)
        if (files := set(manifest_df.inputFiles())) != self._manifest[0]:
            self._manifest = files, manifest_df.collect()
        return [week for week in self._manifest[1] if week.table_name == name]

    def _archive_files(self, name: str, archived_weeks: list[Row]) -> list[DataFrame]:
        paths = sorted(
            (week.path.rsplit("/", 2)[0], week.path) for week in archived_weeks
        )
        by_folder = groupby(paths, key=lambda pair: pair[0])
        return [
            read_exports(self.spark, name, folder, [path for _, path in group])
            for folder, group in by_folder
        ]

    def _write(self, name: str, rows: DataFrame, replaces: bool = False) -> DataFrame:
        with self._locks[name]:
            load_no = self._loads[name].next_load()
            folders = [f"load={load_no}"]
            output_folder = self.write_folder(name, folders[0], by_week(rows, name))
            if replaces:
                self._loads[name].complete(
                    folders[0], TableLayout(folders, load_no, replaced_at=load_no)
                )
            elif output_folder.names() and (
                TABLES[name].weekly_by
                or not self._scans(name, folders, [])[0].isEmpty()
            ):
                self._loads[name].complete(folders[0])
            else:
                output_folder.discard()
                return self._empty(name)
        return self._current(name, folders, [])


def _is_newer_than_stored(rows: DataFrame, stored_df: DataFrame) -> bool:
    """Return whether all of `rows` arrived after every stored row, or False if `rows` has no `arrival_no` column."""
    if "arrival_no" not in rows.columns:
        return False
    return stored_df.filter(
        stored_df.arrival_no >= rows.selectExpr("min(arrival_no)").first()[0]
    ).isEmpty()


def _exclude_archived(
    rows: DataFrame, archived_weeks: list[Row], load_expr: str
) -> DataFrame:
    """Filter out rows whose week this store archived at or after the load given by `load_expr`."""
    cutoffs = sorted(
        (week.last_load, time_literal(week.week_start))
        for week in archived_weeks
        if week.last_load is not None
    )
    is_exported = " OR ".join(
        f"{load_expr} <= {last_load} AND week_start IN ({', '.join(week for _, week in group)})"
        for last_load, group in groupby(cutoffs, key=lambda cutoff: cutoff[0])
    )
    return rows.filter(f"({is_exported}) IS NOT TRUE") if is_exported else rows


def get_latest_revisions(name: str, rows: DataFrame) -> DataFrame:
    """Deduplicate a revised table's stored rows, keeping the row with the highest `load` for each key."""
    keys = [*TABLES[name].key, *TABLES[name].partitions]
    return summarize(
        rows,
        keys,
        **{
            column: f"max_by({column}, load)"
            for column in rows.columns
            if column not in keys
        },
    )


def read_exports(
    spark: SparkSession, name: str, table_folder: str, paths: list[str]
) -> DataFrame:
    """Read whole exports, or individual week partitions of them, from a table's archive folder."""
    schema = f"{TABLES[name].ddl}, export string, week_start date"
    return (
        spark.read.schema(schema)
        .option("basePath", table_folder)
        .parquet(*paths)
        .drop("export")
    )


def by_week(rows: DataFrame, name: str) -> DataFrameWriter:
    """Return a sorted, week-partitioned writer for a weekly table, or a plain writer for any other table.

    The rebalance hint coalesces a small week into one file and splits a large week across tasks according to its size.
    """
    return (
        sorted_partition_writer(rows.hint("rebalance", "week_start"), name)
        if TABLES[name].weekly_by
        else rows.write
    )


def sorted_partition_writer(rows: DataFrame, name: str) -> DataFrameWriter:
    """Return a writer that produces one sorted file per task and week partition."""
    table = TABLES[name]
    sort_columns = [*table.partitions, *table.file_order]
    return (
        rows.sortWithinPartitions(*sort_columns) if sort_columns else rows
    ).write.partitionBy(*table.partitions)
