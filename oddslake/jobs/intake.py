"""The first step of every ingestion job: decode records once and quarantine the invalid ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame

from oddslake.operators.catalog import build_watch_list, with_market_id
from oddslake.operators.keyed import KeyFilter, is_smaller_than_batch
from oddslake.session import in_background
from oddslake.sources.records import to_quarantine_rows, filter_valid
from oddslake.sources.scratch import stage
from oddslake.sources.store import Store

_DRIFT_COLUMNS = ("unlisted", "envelope_unlisted")


def get_watch_list(store: Store, ticker_filter: KeyFilter | None = None) -> DataFrame:
    """Return the store's markets as a watch list. With `ticker_filter`, non-matching markets may be omitted."""
    discoveries = (
        store.read("discoveries", ticker_filter)
        if store.exists("discoveries")
        else None
    )
    return build_watch_list(store.read("markets", ticker_filter), discoveries)


def admit_watched_records(
    store: Store, decoded: DataFrame
) -> AbstractContextManager[DataFrame]:
    """Call `admitted` with the store's watch list, keeping shuffle size proportional to the batch, not the catalog.

    A batch smaller than the market table is staged first, so that only the tickers it references are resolved.
    """
    if is_smaller_than_batch(store.read("markets"), decoded):
        return admitted(store, decoded, get_watch_list(store))
    staged_df = stage(decoded.drop(*_DRIFT_COLUMNS))
    return admitted(
        store, staged_df, get_watch_list(store, KeyFilter(staged_df, "ticker"))
    )


@contextmanager
def admitted(
    store: Store, decoded: DataFrame, watch: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Stage decoded records and yield the valid ones, quarantining the invalid ones in the background.

    With a watch list, only the records of watched markets are yielded, each with its `market_id`.
    """
    decoded = decoded.drop(*_DRIFT_COLUMNS)
    staged_df = stage(decoded if watch is None else with_market_id(decoded, watch))
    with in_background(
        store.spark, lambda: store.append("quarantine", to_quarantine_rows(staged_df))
    ):
        yield (
            filter_valid(staged_df)
            if watch is None
            else staged_df.filter("market_id IS NOT NULL")
        )


def quarantine_records(
    store: Store, records: DataFrame, stage_name: str, reason: str
) -> DataFrame:
    """Quarantine records that are valid but cannot be processed, preserving their decoded fields as JSON."""
    payload_expr = (
        "to_json(struct(* EXCEPT (source, arrival_no, item_no, received_ts)))"
    )
    rejected_df = records.selectExpr(
        "source",
        "arrival_no",
        "item_no",
        f"'{stage_name}' AS stage",
        "received_ts",
        f"'{reason}' AS reason",
        f"{payload_expr} AS raw",
    )
    return store.append("quarantine", rejected_df)
