"""SQL expressions for price ladders: arrays of `(price, qty)` that represent one side of an order book.

Order books contain only bids. A NO bid at p is a YES ask at 1 - p, and vice versa. All expressions except
`normalize_ladder` and `best_bid` expect a normalized ladder.
"""

from __future__ import annotations

PRICE = "decimal(10,4)"
QUANTITY = "decimal(16,2)"
LADDER = f"array<struct<price:{PRICE},qty:{QUANTITY}>>"
EMPTY_LADDER = f"CAST(array() AS {LADDER})"


def normalize_ladder(ladder: str) -> str:
    """Sort by descending price, drop null levels, and deduplicate by price, keeping the last quantity.

    Most stored ladders are already normalized, so the sort is skipped for those.
    """
    is_normalized = f"""array_size(filter({ladder}, (level, i) ->
        level.price IS NULL OR level.qty IS NULL OR level.price >= get({ladder}, i - 1).price)) = 0"""
    sorted_levels = f"""sort_array(filter(
        transform({ladder}, (level, i) -> named_struct('price', level.price, 'position', i, 'qty', level.qty)),
        level -> level.price IS NOT NULL AND level.qty IS NOT NULL), false)"""
    last_per_price = """transform(
        filter(ranked, (level, i) -> NOT level.price <=> get(ranked, i - 1).price),
        level -> named_struct('price', level.price, 'qty', level.qty))"""
    return f"IF({is_normalized}, {ladder}, transform(array({sorted_levels}), ranked -> {last_per_price})[0])"


def resting_levels(ladder: str) -> str:
    """Filter a ladder to its tradable levels, i.e. those with a positive quantity."""
    return f"filter({ladder}, level -> level.qty > 0)"


def best_bid(ladder: str) -> str:
    """Return the highest price with a positive quantity, or null. Checks the first level as a fast path."""
    first = f"get({ladder}, 0)"
    max_other_price = f"array_max(slice({ladder}.price, 2, array_size({ladder})))"
    first_is_best = f"{first}.price IS NOT NULL AND {first}.qty > 0 AND ({first}.price > {max_other_price}) IS NOT FALSE"
    return f"IF({first_is_best}, {first}.price, get({resting_levels(normalize_ladder(ladder))}, 0).price)"


def depth(ladder: str) -> str:
    """Sum the positive quantities in a ladder."""
    merge_fn = "(total, qty) -> CAST(total + greatest(qty, 0) AS decimal(28,2))"
    return f"aggregate({ladder}.qty, CAST(0 AS decimal(28,2)), {merge_fn})"


def opposite_price(price: str) -> str:
    """Return the ask price implied by a bid on the opposite outcome."""
    return f"CAST(1 - {price} AS decimal(11,4))"


def asks_from(opposite_bids: str) -> str:
    """Derive the ask ladder from the opposite outcome's bids, in ascending price order."""
    ask = f"named_struct('price', {opposite_price('bid.price')}, 'qty', bid.qty)"
    return f"transform({resting_levels(opposite_bids)}, bid -> {ask})"


def ladder_to_json(ladder: str) -> str:
    """Serialize a ladder to JSON, e.g. `[["0.4200", "7.00"], ["0.4100", "12.50"]]`."""
    level_json = """concat('["', CAST(level.price AS STRING), '", "', CAST(level.qty AS STRING), '"]')"""
    return f"concat('[', array_join(transform({ladder}, level -> {level_json}), ', '), ']')"


def checksum(yes_bids: str, no_bids: str) -> str:
    """Compute an order book's checksum: the hex SHA-256 of `{"n": NO_BIDS, "y": YES_BIDS}`."""
    return f"""sha2(concat('{{"n": ', {ladder_to_json(no_bids)}, ', "y": ', {ladder_to_json(yes_bids)}, '}}'), 256)"""
