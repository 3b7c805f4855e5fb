"""Jobs that maintain the settlement table from live data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.jobs.intake import admit_watched_records
from oddslake.operators import settlements
from oddslake.operators.keyed import KeyFilter, union_by_name
from oddslake.sources.frames import LIFECYCLE, decode_frames
from oddslake.sources.pages import filter_by_caller, decode_items
from oddslake.sources.store import Store


def record_settlements(store: Store, *outcomes: DataFrame) -> DataFrame:
    """Upsert outcomes into the settlement table, writing only the affected markets, and return the full table."""
    updates = union_by_name(outcomes)
    existing_df = store.read("settlements", KeyFilter(updates, "market_id"))
    store.revise("settlements", settlements.merge_settlements(existing_df, updates))
    return store.read("settlements")


def capture_settlements(
    store: Store, frames: DataFrame, pages: DataFrame | None = None
) -> DataFrame:
    """Upsert the settlements of watched markets from the feed and, if `pages` is given, from sweeps."""
    decoded_df = decode_frames(frames, [LIFECYCLE])
    extractors = [settlements.from_feed]
    if pages is not None:
        decoded_df = union_by_name(
            [decoded_df, decode_items(filter_by_caller(pages, "sweep"), ["market"])]
        )
        extractors.append(settlements.from_sweep)
    with admit_watched_records(store, decoded_df) as records:
        return record_settlements(store, *(extract(records) for extract in extractors))
