"""SQL string expressions for empty values, JSON text and request URLs."""

from __future__ import annotations

from collections.abc import Iterable


def quote_literals(values: Iterable[str]) -> str:
    """Format constants as comma-separated SQL literals. Values are not escaped, so never pass untrusted input."""
    return ", ".join(f"'{value}'" for value in values)


def first_non_empty(*exprs: str) -> str:
    """Return the first string that is neither null nor empty, or null if there is none."""
    return "coalesce(" + ", ".join(f"nullif({expr}, '')" for expr in exprs) + ")"


def null_if_empty_json(json: str) -> str:
    """Return a compact JSON string unchanged, or null if it is an empty array or object."""
    return f"IF({json} IN ('[]', '{{}}'), NULL, {json})"


def endpoint(url: str) -> str:
    """Strip the scheme, host and query string from a URL. The result is not URL-decoded."""
    return f"regexp_replace(substring_index({url}, '?', 1), '^https?://[^/]*', '')"


def endpoint_class(url: str) -> str:
    """Return a URL's endpoint with the ticker replaced by `*`, so requests can be grouped across markets."""
    masked_path = rf"regexp_replace({endpoint(url)}, r'^/markets/[^/]+/orderbook\z', '/markets/*/orderbook')"
    return rf"regexp_replace({masked_path}, r'^/events/[^/]+\z', '/events/*')"
