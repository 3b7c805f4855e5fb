"""Weekly partitioning of the fact tables and archival of old partitions to compressed files.

The manifest is the source of truth for a partition's location: once a week is listed, readers load its rows only
from the archive. Exports that are incomplete or fail verification are never listed, so they are never read.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from oddslake.functions import times
from oddslake.jobs.compaction import lay_out
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.sketches import weekly_sketches
from oddslake.operators.weeks import ARCHIVE_AFTER_MONTHS, PARTITION_NAME
from oddslake.session import run_concurrently
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store, by_week, read_exports
from oddslake.sources.tables import FACT_TABLES

log = logging.getLogger(__name__)


def _get_key_columns(name: str) -> list[str]:
    return ["trade_id", "event_ts"] if name == "trades" else ["id", "event_ts"]


def write_weeks(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Append existing fact rows, unchanged, to their weekly partitions and return the newly inserted rows.

    Writing the same week again is idempotent and does not read or modify any other partition.
    """
    if store.exists(name):
        rows = rows.join(
            store.read_around(name, rows), _get_key_columns(name), "left_anti"
        )
    if name == "orderbook_snapshots" and store.exists("current_books"):
        store.append("dormant_books", rows.select("market_id").distinct())
    return store.append(name, rows)


def read_with_archive_flag(store: Store, name: str) -> DataFrame:
    """Read a fact table's live and archived rows, with an `is_archived` column indicating the source."""
    live_df = store.read_live(name)
    archived_df = store.read_archived(name)
    return union_by_name(
        [
            live_df.selectExpr("*", "false AS is_archived"),
            archived_df.selectExpr("*", "true AS is_archived"),
        ]
    )


def _union_archived_weeks(
    store: Store, name: str, live_df: DataFrame, weeks: DataFrame
) -> DataFrame:
    """Union live rows with the archived rows for `weeks`. Only the distinct weeks are collected to the driver."""
    if not store.exists("archive_manifest"):
        return live_df
    week_starts = [week for (week,) in weeks.select("week_start").distinct().collect()]
    return union_by_name(
        [live_df, store.read_archived(name).filter(col("week_start").isin(week_starts))]
    )


def update_weekly_sketches(store: Store) -> DataFrame:
    """Refresh the weekly trade sketches and return the full sketch table.

    Archived weeks are read only if they have new live rows or no sketch with a matching row count.
    """
    live_df = store.read_live("trades")
    weeks_df = live_df.select("week_start")
    if store.exists("archive_manifest"):
        manifest_df = store.read("archive_manifest").filter("table_name = 'trades'")
        sketch_counts_df = store.read("weekly_sketches").selectExpr(
            "week_start", "trade_rows AS archived_rows"
        )
        weeks_df = weeks_df.union(
            manifest_df.join(
                sketch_counts_df, sketch_counts_df.columns, "left_anti"
            ).select("week_start")
        )
    store.revise(
        "weekly_sketches",
        weekly_sketches(_union_archived_weeks(store, "trades", live_df, weeks_df)),
    )
    return store.read("weekly_sketches")


def archive_weeks(
    store: Store,
    as_of: datetime,
    location: str | None = None,
    after_months: int = ARCHIVE_AFTER_MONTHS,
    names: tuple[str, ...] = FACT_TABLES,
) -> DataFrame:
    """Export weeks that started at least `after_months` months ago and return the updated manifest.

    Only exports with verified row counts are added to the manifest. An archived week is re-exported only if it has
    late-arriving rows. Sketches are saved for trade partitions, so distinct counts never need to read the archive.
    """
    cutoff = times.subtract_months(times.to_utc(as_of).date(), after_months)
    is_due = times.before(times.week_start_date(cutoff, weeks_ahead=1))
    location = (location or f"{store.root}/archive").rstrip("/")
    exports = run_concurrently(
        store.spark,
        *(
            partial(_export_weeks, store, name, is_due, f"{location}/{name}")
            for name in names
        ),
    )
    counts_df = stage(
        union_by_name(exports).selectExpr(
            "*", PARTITION_NAME, f"{times.time_literal(as_of)} AS archived_at"
        )
    )
    for row in counts_df.filter("live_rows <> archived_rows").collect():
        log.error(
            "%s stays live: exported %d of its %d rows",
            row.partition_name,
            row.archived_rows,
            row.live_rows,
        )
    store.revise("archive_manifest", counts_df.filter("live_rows = archived_rows"))
    return store.read("archive_manifest").drop("last_load")


def _export_weeks(store: Store, name: str, is_due: str, table_folder: str) -> DataFrame:
    """Export the weeks matching `is_due` as ZSTD Parquet and return source and exported row counts per week."""
    layout = store.layout(name)
    live_df = store.read_live(name, layout).filter(is_due)
    source_df = _union_archived_weeks(store, name, live_df, live_df)
    path = f"{table_folder}/export={uuid.uuid4().hex}"
    sketch_tasks = (
        [lambda: store.revise("weekly_sketches", weekly_sketches(source_df))]
        if name == "trades"
        else []
    )
    run_concurrently(
        store.spark,
        lambda: by_week(source_df, name).option("compression", "zstd").parquet(path),
        *sketch_tasks,
    )
    exported_df = read_exports(store.spark, name, table_folder, [path])
    combined_df = union_by_name(
        [
            source_df.selectExpr("week_start", "1 AS live"),
            exported_df.selectExpr("week_start", "1 AS exported"),
        ]
    )
    counts_df = summarize(
        combined_df,
        ["week_start"],
        live_rows="count(live)",
        archived_rows="count(exported)",
    )
    manifest_entries_df = counts_df.withColumns(
        {"table_name": lit(name), "last_load": lit(layout.last_load)}
    )
    return manifest_entries_df.withColumn(
        "path", concat(lit(f"{path}/week_start="), "week_start")
    )


def prune_archived_rows(store: Store, names: tuple[str, ...] = FACT_TABLES) -> None:
    """Ensure that reads of the live tables do not scan archived rows.

    Imported rows still read from their original location are rewritten once into weekly partitions, excluding
    archived weeks. Other rows need no rewrite because readers already skip archived partition directories.
    """
    run_concurrently(store.spark, *(partial(lay_out, store, name) for name in names))
