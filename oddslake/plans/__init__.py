"""Named queries: each takes a Spark session and a data directory, and returns a DataFrame.

The directory is either a store or contains one `<table>.parquet` per table, and is never modified. A query that
runs a write job uses a temporary store seeded with the directory's tables, and returns the job's results.
Use `oddslake.jobs` and `oddslake.streaming`, or the command line, to write to your own store.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, datetime
from importlib.resources import files
from string import Template

from pyspark.sql import DataFrame

# Default as-of timestamp for queries that depend on the current time, fixed so that results are reproducible.
AS_OF = datetime(2025, 12, 24, 18, tzinfo=UTC)
TODAY = AS_OF.date()


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each query that can be expressed in SQL, keyed by query name.

    Files with a leading underscore hold shared common table expressions rather than queries. For example,
    queries include `_books.sql` as `$books`.
    """
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text().strip()
        for file in (files(__name__) / "sql").iterdir()
    }
    shared_ctes = {
        name.removeprefix("_"): sql
        for name, sql in sql_by_name.items()
        if name.startswith("_")
    }
    return {
        name: Template(sql).safe_substitute(shared_ctes)
        for name, sql in sql_by_name.items()
        if not name.startswith("_")
    }
