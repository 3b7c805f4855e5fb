"""Queries on the weekly partitioning, archival and growth of the fact tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddslake.functions import times
from oddslake.jobs import archive, backfill, compaction
from oddslake.jobs.views import register_views
from oddslake.operators import weeks
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.trade_history import VOLUME_TYPE
from oddslake.plans import AS_OF, TODAY
from oddslake.session import run_concurrently
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES

SERIES_OVERVIEW_SQL = """
WITH recorded AS (
    SELECT market_id, 'trade' AS kind, is_archived FROM lake_trades
    UNION ALL SELECT market_id, 'book', is_archived FROM lake_orderbook_snapshots
    UNION ALL SELECT market_id, 'update', is_archived FROM lake_market_updates
    UNION ALL SELECT market_id, 'settlement', false FROM lake_settlements
    UNION ALL SELECT market_id, 'problem', false FROM lake_quality_events
), per_market AS (
    SELECT market_id, count_if(kind = 'trade') AS trades, count_if(kind = 'book') AS books,
           count_if(kind = 'update') AS updates, count_if(kind = 'settlement') AS settled,
           count_if(kind = 'problem') AS problems, count_if(is_archived) AS archived
    FROM recorded GROUP BY market_id
)
SELECT m.series_ticker, max(s.title) AS title, count(DISTINCT e.ticker) AS events, count(*) AS markets,
       coalesce(sum(settled), 0) AS settled, coalesce(sum(trades), 0) AS trades, coalesce(sum(books), 0) AS books,
       coalesce(sum(updates), 0) AS updates, coalesce(sum(problems), 0) AS quality_events,
       coalesce(sum(archived), 0) AS archived_rows
FROM lake_markets m
LEFT JOIN lake_market_series s ON s.ticker = m.series_ticker
LEFT JOIN lake_market_events e ON e.ticker = m.event_ticker
LEFT JOIN per_market p ON p.market_id = m.id
GROUP BY m.series_ticker
"""


def weekly_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three fact tables partitioned by week, then read back and summarize each partition."""
    tables = Store(spark, data_dir)
    store = tables.branch(adopt=[])
    run_concurrently(
        spark,
        *(
            partial(archive.write_weeks, store, name, tables.read(name))
            for name in FACT_TABLES
        ),
    )
    return weeks.summarize_weeks(store.facts())


def store_compaction(
    spark: SparkSession, data_dir: str, today: date = TODAY, resume_after: int = 3
) -> DataFrame:
    """Append the fact tables in one load per ingestion weekday, compact them, and report the action per partition.

    A weekly partition is `open` until the week ends. After that it is `compacted` if it spanned multiple loads, and
    `kept` otherwise. `rows_since` counts the rows returned to an incremental reader that had consumed the first
    `resume_after` loads before compaction.
    """
    tables = Store(spark, data_dir)
    store = tables.branch(adopt=[])

    def append_daily_loads(name: str) -> list[int]:
        load_offsets = [0]
        for weekday in range(7):
            store.add(name, tables.read(name).filter(f"weekday(ingest_ts) = {weekday}"))
            load_offsets.append(store.layout(name).last_load)
        return load_offsets

    def read_full_and_incremental(name: str, load_offsets: list[int]) -> DataFrame:
        all_rows = store.read_folders(name, store.layout(name).folders).select(
            "week_start", "load"
        )
        incremental_rows = store.read_since(
            name, load_offsets[resume_after]
        ).selectExpr("week_start", "1 AS resumed")
        return union_by_name([all_rows, incremental_rows]).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    offsets_per_table = run_concurrently(
        spark, *(partial(append_daily_loads, name) for name in FACT_TABLES)
    )
    report = compaction.compact(store, times.week_start_date(today))
    counts = summarize(
        union_by_name(map(read_full_and_incremental, FACT_TABLES, offsets_per_table)),
        ["table_name", "week_start"],
        row_count="count(load)",
        loads="count(DISTINCT load)",
        rows_since="count(resumed)",
    )
    return counts.join(report, ["table_name", "week_start"]).select(
        "table_name",
        "week_start",
        "action",
        "row_count",
        "loads",
        "rows_since",
        "files_before",
        "files_after",
    )


def partition_upkeep(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    weeks_ahead: int = weeks.WEEKS_AHEAD,
) -> DataFrame:
    """List each fact table's weekly partitions from the earliest to `weeks_ahead` weeks out, flagging missing ones."""
    return weeks.compute_week_coverage(
        Store(spark, data_dir).facts(), today, weeks_ahead
    )


def weekly_archive(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Move weekly partitions older than 36 months to the archive and return its manifest."""
    store = Store(spark, data_dir).branch()
    manifest = archive.archive_weeks(store, as_of)
    archive.prune_archived_rows(store)
    return manifest


def archive_query(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive old trades, then aggregate trades by month across the archive and the live table."""
    store = Store(spark, data_dir).branch()
    archive.archive_weeks(store, as_of, names=("trades",))
    archive.prune_archived_rows(store, names=("trades",))
    return summarize(
        archive.read_with_archive_flag(store, "trades"),
        ["trunc(CAST(event_ts AS DATE), 'month') AS month_start"],
        archived_trades="count_if(is_archived)",
        live_trades="count_if(NOT is_archived)",
        market_count="count(DISTINCT market_id)",
        volume=f"CAST(sum(quantity) AS {VOLUME_TYPE})",
    )


def archive_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days_later: int = 14
) -> DataFrame:
    """Archive old trades, backfill, archive again after `days_later` days, and report the action per partition.

    A weekly partition is `kept` if its archive files are unchanged, `refreshed` if they were rewritten to include
    backfilled trades, `archived` if it was first archived by the second run, and `live` otherwise.
    """
    store = Store(spark, data_dir).branch()
    archive.archive_weeks(store, as_of, names=("trades",))
    archive.prune_archived_rows(store, names=("trades",))
    initial_trades = archive.read_with_archive_flag(store, "trades")
    backfill.backfill_settlements(store, store.read("rest_pages"))
    backfilled_trades = backfill.backfill_trades(store, store.read("rest_pages"))
    manifest = archive.archive_weeks(
        store, as_of + timedelta(days=days_later), names=("trades",)
    )
    return summarize(
        union_by_name(
            [
                initial_trades.selectExpr("week_start", "is_archived AS was_archived"),
                backfilled_trades.selectExpr("week_start", "1 AS added"),
                store.read("trades").selectExpr(
                    "week_start", "1 AS stored", "quantity"
                ),
                manifest.filter("table_name = 'trades'").select(
                    "week_start", "archived_rows"
                ),
            ]
        ),
        ["week_start"],
        action="""CASE WHEN max(archived_rows) IS NULL THEN 'live'
            WHEN bool_or(was_archived) IS NOT TRUE THEN 'archived'
            WHEN count(added) > 0 THEN 'refreshed' ELSE 'kept' END""",
        rows_before="count(was_archived)",
        rows_added="count(added)",
        rows_after="count(stored)",
        volume=f"CAST(sum(quantity) AS {VOLUME_TYPE})",
        manifest_rows="max(archived_rows)",
    )


def adhoc_sql_views(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register the catalog, fact tables and archive as `lake_*` views, and query them for a per-series overview."""
    store = Store(spark, data_dir).branch()
    archive.archive_weeks(store, as_of)
    register_views(store, prefix="lake_")
    return spark.sql(SERIES_OVERVIEW_SQL)


def retention_tiers(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Assign each weekly partition of the fact tables to the live, cold or archive tier."""
    return weeks.assign_retention_tiers(Store(spark, data_dir).facts(), today)


def storage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fact table's daily growth and the number of late-arriving rows for past weeks."""
    return weeks.compute_storage_growth(Store(spark, data_dir).facts())


def ingest_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the delay from exchange event time to ingestion, per table and week."""
    return weeks.compute_ingest_delays(Store(spark, data_dir).facts())
