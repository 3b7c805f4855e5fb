"""Deterministic row ids that can be computed without coordination between tasks."""

from __future__ import annotations


def market_id(ticker: str) -> str:
    """Hash a ticker to a positive 60-bit id for a new market. Rare collisions are rejected by the market merge."""
    return f"(1 + CAST(conv(substring(sha2({ticker}, 256), 1, 15), 16, 10) AS BIGINT))"


def hashed_id(*columns: str) -> str:
    """Hash columns to an id between 2^61 and 2^62, well above the sequential ids of imported rows."""
    return f"({2**61} + pmod(xxhash64({', '.join(columns)}), {2**61}))"


def landed_record_id(arrival_no: str = "arrival_no", item_no: str = "item_no") -> str:
    """Return the row id for a raw record. Ids are above 2^62 and do not imply any ordering.

    Item numbers are distributed evenly over 62 bits with Fibonacci hashing and added to the arrival number, so ids
    are unique as long as the range of arrival numbers times the maximum page size stays below 2^60.
    """
    item_offset = f"shiftleft((({item_no} + 1L) * 1327217885) & {2**31 - 1}, 31)"
    return f"({2**62} | (({arrival_no} & {2**62 - 1}) + {item_offset}))"
