"""A scheduled job that compacts the small files left by repeated appends.

Each week's loads are rewritten as a few sorted files. Every row keeps its load number, so full and incremental reads
return the same results as before. New files are committed only after their row counts are verified, so an interrupted
run changes nothing and the next run redoes the work. Compaction can run concurrently with the appending job.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit

from oddslake.operators.keyed import union_by_name, summarize
from oddslake.session import run_concurrently
from oddslake.sources.loads import ADOPTED, TableLayout
from oddslake.sources.store import (
    Store,
    by_week,
    sorted_partition_writer,
    get_latest_revisions,
)
from oddslake.sources.tables import FACT_TABLES, TABLES

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "table_name string, week_start date, action string, files_before bigint, files_after bigint"


@dataclass(frozen=True)
class FileSize:
    """Target size of compacted files. A week never gains files and is not split below `min_rows` rows per file."""

    target_bytes: int = 256 << 20
    min_rows: int = 100_000

    def files_for(self, week: Row) -> int:
        """Return the number of output files for a week, given its `rows`, `files` and `bytes` statistics."""
        return max(
            1,
            min(
                week.files,
                math.ceil(week.bytes / self.target_bytes),
                week.rows // self.min_rows,
            ),
        )


def compact(
    store: Store,
    current_week: date | None,
    size: FileSize = FileSize(),
    names: Iterable[str] = FACT_TABLES,
) -> DataFrame:
    """Compact each closed week that spans multiple loads, and report the `action` and file counts for every week.

    Weeks from `current_week` onward are `open` and are skipped; pass None to compact them too. A week is `kept` if it
    is already in a single folder or its new files fail verification. A table not partitioned by week is treated as
    one closed week. Revised tables have no open weeks, and their outdated revisions are dropped. Adopted rows are
    left in place.
    """
    reports = run_concurrently(
        store.spark,
        *(partial(_compact_table, store, name, current_week, size) for name in names),
    )
    return store.spark.createDataFrame(
        [row for report in reports for row in report], _REPORT_SCHEMA
    )


def _compact_table(
    store: Store, name: str, current_week: date | None, size: FileSize
) -> list[tuple]:
    layout = store.layout(name)
    if not layout.own_folders:
        return []
    stored_df = store.read_folders(name, layout.own_folders)
    stats_before = _weeks(stored_df)

    def is_open(week: date | None) -> bool:
        return (
            not TABLES[name].revised
            and None not in (week, current_week)
            and week >= current_week
        )

    target_file_counts = {
        week: size.files_for(stats)
        for week, stats in stats_before.items()
        if len(stats.folders) > 1 and not is_open(week)
    }
    stats_after = (
        _rewrite_weeks(store, name, layout, stored_df, target_file_counts, stats_before)
        if target_file_counts
        else {}
    )
    return [
        (
            (name, week, "compacted", stats.files, stats_after[week].files)
            if week in stats_after
            else (
                name,
                week,
                "open" if is_open(week) else "kept",
                stats.files,
                stats.files,
            )
        )
        for week, stats in stats_before.items()
    ]


def _rewrite_weeks(
    store: Store,
    name: str,
    layout: TableLayout,
    stored_df: DataFrame,
    due: dict[date, int],
    before: dict[date, Row],
) -> dict[date, Row]:
    """Rewrite each week in `due` to its target file count. Commit the verified weeks and return their statistics."""
    rows = stored_df.filter(_is_in_weeks(stored_df, due)).drop("file")
    expected_counts = {week: before[week].rows for week in due}
    if TABLES[name].revised:
        # Retain tombstones for as long as they may be masking an adopted row.
        rows = get_latest_revisions(name, rows).filter(
            "withdrawn IS NOT TRUE" if store.is_laid_out(name) else "true"
        )
        expected_counts = dict.fromkeys(due, 0) | dict(
            rows.groupBy(_week(rows)).count().collect()
        )

    folder = store.loads(name).next_compaction(layout.last_load)
    store.write_folder(
        name, folder, sorted_partition_writer(_into_files(name, rows, due), name)
    )
    written_stats = _weeks(store.read_folders(name, [folder]))
    after = {
        week: written_stats.get(week, Row(rows=0, files=0, folders=[])) for week in due
    }
    for week in [week for week in due if after[week].rows != expected_counts[week]]:
        log.error(
            "%s keeps its files of %s: wrote %d of %d rows",
            name,
            week,
            after.pop(week).rows,
            expected_counts[week],
        )
    folders = sorted(
        folder for stats in (before | after).values() for folder in stats.folders
    )
    adopted_folders = [ADOPTED] if ADOPTED in layout.folders else []
    store.loads(name).complete(
        folder, layout._replace(folders=adopted_folders + folders)
    )
    return after


def _into_files(name: str, rows: DataFrame, due: dict[date, int]) -> DataFrame:
    """Repartition rows so that each small week is written by one task and each large week is split evenly.

    Large weeks are range-partitioned by sort order, which can also split a high-volume market across files.
    """
    small_weeks = [week for week, num_files in due.items() if num_files == 1]
    large_week_dfs = (
        rows.filter(_is_in_weeks(rows, [week])).repartitionByRange(
            num_files, *TABLES[name].file_order, *TABLES[name].key, "load"
        )
        for week, num_files in due.items()
        if num_files > 1
    )
    num_partitions = min(
        len(small_weeks),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return union_by_name(
        [
            rows.filter(_is_in_weeks(rows, small_weeks)).repartition(
                max(num_partitions, 1), _week(rows)
            ),
            *large_week_dfs,
        ]
    )


def _weeks(stored_df: DataFrame) -> dict[date, Row]:
    """Return the `rows`, `files`, `bytes` and `folders` statistics of each week without reading any data columns."""
    file_stats = stored_df.groupBy(
        _week(stored_df).alias("week_start"), "file.file_path", "file.file_size"
    ).count()
    week_stats = summarize(
        file_stats,
        ["week_start"],
        rows="sum(count)",
        files="count(*)",
        bytes="sum(file_size)",
        folders="collect_set(regexp_extract(file_path, '.*/((load|compacted)=.*)/', 1))",
    )
    return {stats.week_start: stats for stats in week_stats.collect()}


def _week(rows: DataFrame) -> Column:
    return col("week_start") if "week_start" in rows.columns else lit(None).cast("date")


def _is_in_weeks(rows: DataFrame, weeks: Iterable[date | None]) -> Column:
    return _week(rows).isin([week for week in weeks if week]) | (
        _week(rows).isNull() & lit(None in weeks)
    )


def lay_out(store: Store, name: str) -> None:
    """Copy a table's adopted live rows into the store, partitioned by week if applicable. A no-op if already done.

    The rows stay in load 0, so incremental readers do not treat them as new.
    """
    if store.is_laid_out(name):
        return
    layout = store.layout(name)
    adopted_df = store.read_folders(name, [ADOPTED]).drop("file")
    folder = store.loads(name).next_compaction(layout.last_load)
    store.write_folder(name, folder, by_week(adopted_df, name))
    folders = [
        folder if old_folder == ADOPTED else old_folder for old_folder in layout.folders
    ]
    store.loads(name).complete(folder, layout._replace(folders=folders))


def list_superseded_folders(store: Store, names: Iterable[str] = TABLES) -> DataFrame:
    """List the `path` of every folder its table no longer uses. Delete them only once no running query reads them."""
    paths = [
        (name, f"{store.root}/{name}/{folder}")
        for name in names
        for folder in store.loads(name).superseded()
    ]
    return store.spark.createDataFrame(paths, "table_name string, path string")
