"""Collect, monitor, archive and query prediction-market data."""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from oddslake.functions.times import to_utc, week_start_date
from oddslake.jobs import (
    archive,
    backfill,
    books,
    collector,
    compaction,
    logs,
    monitor,
    trades,
    training,
)
from oddslake.jobs.views import register_views
from oddslake.operators import weeks
from oddslake.operators.catalog import DEFAULT_TAGS, Scope
from oddslake.operators.freshness import STALE_AFTER_SECONDS
from oddslake.operators.health import Cycle
from oddslake.operators.requests import LOOK_BACK_MINUTES, TICK_SECONDS
from oddslake.plans import named_queries
from oddslake.session import STARTUP_SETTINGS
from oddslake.sources.store import Store
from oddslake.sources.tables import TABLES
from oddslake.streaming import health, ingest, markets
from oddslake.streaming.monitor import Watch, monitored_collector
from oddslake.streaming.runtime import (
    IDLE_TIMEOUT_SECONDS,
    Landed,
    run_available_now,
    run_until_stopped,
)

# Each streaming job with the landed tables that it reads.
STREAMS = {
    "collector": (ingest.collector, "feed_frames", "rest_pages"),
    "monitored": (monitored_collector, "feed_frames", "rest_pages", "request_records"),
    "books": (ingest.book_history, "feed_frames"),
    "polled-books": (ingest.polled_books, "feed_frames", "rest_pages"),
    "trades": (ingest.trades, "feed_frames"),
    "settlements": (ingest.settlements, "feed_frames"),
    "discovery": (ingest.discovery, "rest_pages"),
    "status": (markets.market_status, "feed_frames"),
    "candles": (markets.trade_candles, "feed_frames"),
    "quotes": (markets.trade_quotes, "feed_frames"),
    "subscriptions": (health.subscription_health, "feed_frames"),
    "requests": (health.request_health, "request_records"),
    "silences": (health.market_silences, "feed_frames"),
}


def _resolve_as_of(args: argparse.Namespace) -> datetime:
    return to_utc(args.as_of) if args.as_of else datetime.now(UTC)


def _build_scope(args: argparse.Namespace) -> Scope:
    return Scope(tuple(args.tags), polled_books=not args.feed_books_only)


def _filter_supported_kwargs(
    function: Callable, **options: object
) -> dict[str, object]:
    parameters = inspect.signature(function).parameters
    return {
        name: value
        for name, value in options.items()
        if name in parameters and value is not None
    }


def _create_stop_event() -> threading.Event:
    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    return stop


def _collect(store: Store, args: argparse.Namespace) -> DataFrame:
    """Apply the landed frames and pages to all seven market tables."""
    return collector.run_collector(
        store, Store(store.spark, args.input), args.env, _build_scope(args)
    )


def _stream(store: Store, args: argparse.Namespace) -> None:
    """Run a streaming job over files as they land."""
    job, *names = STREAMS[args.job]
    places = [(args.input, name) for name in names]
    places += [
        (folder, "request_records")
        for folder in args.requests
        if "request_records" in names
    ]
    max_bytes = args.batch_mb and args.batch_mb << 20
    sources = [
        Landed(store.spark, folder, name, max_bytes, args.patience)
        for folder, name in places
    ]
    writer = job(
        store,
        *sources,
        **_filter_supported_kwargs(
            job, scope=_build_scope(args), watch=Watch(_resolve_as_of(args))
        ),
    )
    with collector.recorded_run(store, args.env):
        if args.once:
            run_available_now(writer)
        else:
            run_until_stopped(
                writer.trigger(processingTime=f"{args.interval} seconds"),
                _create_stop_event(),
            )


def _poll(store: Store, args: argparse.Namespace) -> DataFrame:
    """Load the polling fallback: polled books together with the feed's, and polled trades from each mark on."""
    landed = Store(store.spark, args.input)
    books.load_books(store, landed.read("feed_frames"), landed.read("rest_pages"))
    return trades.poll_trades(store, landed.read("rest_pages"))


def _backfill(store: Store, args: argparse.Namespace) -> DataFrame:
    """Recover closed markets with their outcomes and trades, and count them per series."""
    pages = Store(store.spark, args.input).read("rest_pages")
    backfill.backfill_settlements(store, pages, args.series, args.tags)
    backfill.backfill_trades(store, pages)
    return store.read("backfill_counts").orderBy("is_total", "series_ticker")


def _logs(store: Store, args: argparse.Namespace) -> DataFrame:
    """Bring the request log, the run ledger and the quality tables up to date."""
    landed = Store(store.spark, args.input)
    frames, pages, requests = map(
        landed.read, ("feed_frames", "rest_pages", "request_records")
    )
    logs.log_requests(store, requests)
    logs.update_run_ledger(store, store.read("run_records"), requests, frames)
    logs.quarantine_records(store, frames, pages)
    logs.quarantine_orphans(store, pages)
    return (
        logs.log_quality(store, frames, pages).groupBy("event_type", "severity").count()
    )


def _monitor(store: Store, args: argparse.Namespace) -> DataFrame | None:
    """Run the health checks, log their results, and append an alert for each failure."""

    def cycle() -> Cycle:
        return Cycle(_resolve_as_of(args), args.look_back, args.stale_after, args.week)

    if args.serve:
        return monitor.serve(store, cycle, _create_stop_event(), args.interval)
    return monitor.raise_alerts(store, cycle()).select("title", "description")


def _partitions(store: Store, args: argparse.Namespace) -> DataFrame:
    """Name the weeks that the fact tables lack, up to some weeks ahead."""
    coverage = weeks.compute_week_coverage(
        store.facts(), _resolve_as_of(args).date(), args.weeks_ahead
    )
    missing = coverage.filter("is_missing").select(
        "partition_name", "week_start", "is_upcoming"
    )
    return missing.orderBy("week_start", ascending=False)


def _archive(store: Store, args: argparse.Namespace) -> DataFrame:
    """Export the old weeks, verify them and list them in the manifest."""
    manifest = archive.archive_weeks(
        store, _resolve_as_of(args), args.location, args.after_months
    )
    if args.shrink:
        archive.prune_archived_rows(store)
    return manifest.orderBy("partition_name")


def _compact(store: Store, args: argparse.Namespace) -> DataFrame:
    """Merge the small files of finished weeks, and drop outdated revisions. This may run beside a stream."""
    current_week = (
        None if args.open_weeks else week_start_date(_resolve_as_of(args).date())
    )
    report = compaction.compact(
        store,
        current_week,
        compaction.FileSize(args.file_mb << 20),
        args.tables or TABLES,
    )
    return report.orderBy("table_name", "week_start")


def _superseded(store: Store, args: argparse.Namespace) -> DataFrame:
    """List the folders that no table uses any more, for you to remove once no running query reads them."""
    return compaction.list_superseded_folders(store)


def _train(store: Store, args: argparse.Namespace) -> DataFrame:
    """Fit and save the activity, latency and price calibration models; the last two on what precedes --as-of."""
    training.cluster_markets(store)
    training.train_latency_model(store, _resolve_as_of(args))
    training.calibrate_prices(store, _resolve_as_of(args))
    return store.read("calibration_model")


def _sql(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the store's tables, archived weeks included."""
    register_views(store)
    return store.spark.sql(args.statement)


def _query(store: Store, args: argparse.Namespace) -> DataFrame:
    """Run a named query without changing the store."""
    query = named_queries()[args.name]
    now = _resolve_as_of(args)
    options = _filter_supported_kwargs(
        query, as_of=now, today=now.date(), ticker=args.ticker, category=args.category
    )
    return query(store.spark, store.root, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="oddslake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    common, landed, timed, tagged, recorded = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--store", required=True, help="the folder that holds the tables"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    common.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="how much of an unsaved result to print",
    )
    landed.add_argument(
        "--input",
        required=True,
        help="the landing folder; a new store adopts the tables in it",
    )
    timed.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="an ISO date or time to use instead of now",
    )
    tagged.add_argument(
        "--tags",
        nargs="+",
        default=DEFAULT_TAGS,
        help="follow the series with any of these tags",
    )
    recorded.add_argument(
        "--env",
        choices=collector.ENVIRONMENTS,
        default="demo",
        help="recorded with the run",
    )
    recorded.add_argument(
        "--feed-books-only",
        action="store_true",
        help="leave polled books out of the history",
    )

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.removeprefix("_")
        added = commands.add_parser(
            name, parents=[common, *parents], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added.add_argument

    command(_collect, landed, tagged, recorded)
    option = command(_stream, landed, tagged, recorded, timed)
    option("job", choices=STREAMS)
    option("--once", action="store_true", help="stop after what has landed so far")
    option(
        "--interval",
        type=int,
        default=60,
        metavar="SECONDS",
        help="how often to look for new files",
    )
    option(
        "--batch-mb",
        type=int,
        metavar="MB",
        help="how much of each source a batch admits; default: 32 a core",
    )
    option(
        "--patience",
        type=float,
        default=IDLE_TIMEOUT_SECONDS,
        metavar="SECONDS",
        help="how long frames and pages wait for each other; 0 takes what has landed to be all there is",
    )
    option(
        "--requests",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="more landing folders with request records",
    )
    command(_poll, landed)
    option = command(_backfill, landed, tagged)
    option(
        "--series", nargs="+", help="recover these series instead of the tagged ones"
    )
    command(_logs, landed)
    option = command(_monitor, timed)
    option("--look-back", type=int, default=LOOK_BACK_MINUTES, metavar="MINUTES")
    option("--stale-after", type=int, default=STALE_AFTER_SECONDS, metavar="SECONDS")
    option(
        "--week",
        type=date.fromisoformat,
        help="a day of the week whose partitions to check; default: next week",
    )
    option("--serve", action="store_true", help="repeat the cycle until stopped")
    option("--interval", type=float, default=TICK_SECONDS, metavar="SECONDS")
    option = command(_partitions, timed)
    option("--weeks-ahead", type=int, default=weeks.WEEKS_AHEAD)
    option = command(_archive, timed)
    option("--location", help="the folder for archive files; default: inside the store")
    option("--after-months", type=int, default=weeks.ARCHIVE_AFTER_MONTHS)
    option(
        "--shrink",
        action="store_true",
        help="also lay adopted plain files out by week, less the archived weeks",
    )
    option = command(_compact, timed)
    option(
        "tables",
        nargs="*",
        choices=sorted(TABLES),
        metavar="TABLE",
        help="default: all",
    )
    option(
        "--file-mb",
        type=int,
        default=compaction.FileSize().target_bytes >> 20,
        metavar="MB",
    )
    option(
        "--open-weeks",
        action="store_true",
        help="also merge the weeks that are not over",
    )
    command(_superseded)
    command(_train, timed)
    option = command(_sql)
    option("statement")
    option = command(_query, timed)
    option("name", choices=sorted(named_queries()), metavar="NAME")
    option("--ticker")
    option("--category")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the active Spark session, or on a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("oddslake").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("oddslake")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    store = (
        Store.create(spark, args.store, base=args.input)
        if "input" in args
        else Store(spark, args.store)
    )
    result = args.run(store, args)
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
