"""URL parsing helpers. Crawled URLs are often malformed, so these functions never raise or return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract

from oddslake.llm.corpus import sanitize_text

_HOST_PREFIX_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*+:(?=//))?(?://)?(?:[^/?#@]*+@)?"


def extract_host(url_col: str) -> Column:
    """Extract the lowercase host from a URL column, without user info, port or trailing dot. Empty if there is none."""
    return regexp_extract(
        lower(sanitize_text(url_col)),
        rf"{_HOST_PREFIX_PATTERN}([^/?#:\s]*[^/?#:\s.])",
        1,
    )


def extract_path(url_col: str) -> Column:
    """Extract the path and query string from a URL column, without the fragment."""
    return regexp_extract(
        sanitize_text(url_col), rf"{_HOST_PREFIX_PATTERN}[^/?#]*+([^#]*)", 1
    )
