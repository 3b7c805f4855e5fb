"""Expose a store's tables as temporary views for ad hoc SQL."""

from __future__ import annotations

from oddslake.jobs.archive import read_with_archive_flag
from oddslake.sources.store import Store
from oddslake.sources.tables import FACT_TABLES, MARKET_TABLES, TABLES


def register_views(store: Store, prefix: str = "") -> list[str]:
    """Register a temporary view of the current snapshot of each table and return the view names.

    A fact table's view covers both live and archived weeks; `<table>_live` and `<table>_archive` expose them
    separately. Filter on `week_start` for partition pruning.
    """
    views = {}
    for name in TABLES:
        if name in FACT_TABLES:
            views[name] = read_with_archive_flag(store, name)
            views |= {
                f"{name}_live": store.read_live(name),
                f"{name}_archive": store.read_archived(name),
            }
        elif name in (*MARKET_TABLES, "quality_events") or store.exists(name):
            views[name] = store.read(name)
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]
