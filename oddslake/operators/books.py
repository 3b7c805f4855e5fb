"""Rebuild order books from snapshot and delta messages.

Messages are applied per market, in arrival order:

* A snapshot replaces both sides. A duplicate price keeps its last quantity, and zero quantities are retained.
* A delta **sets** one level's quantity rather than adding to it, so a feed of signed increments would produce
  incorrect books. Zero deletes the level, and any side other than exactly "yes" means NO.
* Only arrival order matters. The exchange timestamp is recorded but never used to reorder messages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.types import StructField, StructType

from oddslake.functions.ids import landed_record_id
from oddslake.functions.ladders import (
    EMPTY_LADDER,
    LADDER,
    best_bid,
    normalize_ladder,
    checksum,
    opposite_price,
)
from oddslake.operators.keyed import last_per_key, join_lookup, union_by_name, summarize
from oddslake.operators.replay import (
    DELTA,
    PROBE,
    SEED,
    SIDES,
    SNAPSHOT,
    replay_batches,
)
from oddslake.operators.timeline import SLICE_COLUMN, Timeline, latest, adjacent_value
from oddslake.sources import frames
from oddslake.sources.records import filter_by_type
from oddslake.sources.tables import POSITION_COLUMNS

CANONICAL_SIDES = tuple(f"{normalize_ladder(side)} AS {side}" for side in SIDES)

# Per-market load offsets, tracked separately for feed frames and polled books.
_SOURCE_OFFSETS = {
    "last_frame_no": "IF(item_no < 0, arrival_no, NULL)",
    "last_poll_no": "IF(item_no < 0, NULL, arrival_no)",
}
_MIN_MESSAGES_PER_TASK = 10_000
# Maximum number of book lookup keys to broadcast, at 20 bytes each.
_MAX_BOOKS_FETCHED = 1 << 21


def normalize_book_messages(records: DataFrame) -> DataFrame:
    """Normalize the snapshots, deltas and polled books among watched records to a common schema.

    A delta uses the exchange timestamp unless it is missing or zero. All other messages use their receipt time.
    """
    return filter_by_type(records, *frames.BOOK_TYPES, "polled_book").selectExpr(
        "market_id",
        *POSITION_COLUMNS,
        f"IF(record_type = '{frames.DELTA}', {DELTA}, {SNAPSHOT}) AS kind",
        f"IF(record_type = '{frames.DELTA}' AND ts_ms > 0, timestamp_millis(ts_ms), received_ts) AS event_ts",
        "received_ts AS ingest_ts",
        f"IF(record_type = '{frames.DELTA}', IF(side = 'yes', 'yes', 'no'), NULL) AS side",
        f"IF(record_type = '{frames.DELTA}', price_dollars, NULL) AS price",
        f"IF(record_type = '{frames.DELTA}', delta_fp, NULL) AS qty",
        *(
            f"IF(record_type = '{frames.DELTA}', NULL, {side}) AS {side}"
            for side in SIDES
        ),
    )


def book_history(messages: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Return the full book and its checksum after each message that changes it: states A, A, B, A give three rows.

    Args:
        messages: Output of `normalize_book_messages`, from a staged table because it is read more than once.
        seeds: The initial books, one per market, each at a position before that market's messages.
            A market without a seed starts empty, and its first message always produces a row.
    """
    books = _replay_in_slices(
        messages.selectExpr("*", "false AS wanted"), seeds, changes=True
    )
    return books.selectExpr(
        f"{landed_record_id()} AS id",
        "market_id",
        "event_ts",
        "ingest_ts",
        *SIDES,
        f"{checksum(*SIDES)} AS checksum",
        *POSITION_COLUMNS,
    )


def attach_books(
    probes: DataFrame, messages: DataFrame, seeds: DataFrame | None = None
) -> DataFrame:
    """As-of join each probe row, by `market_id` and position, to the book that was current when it arrived.

    `book_arrival_no` is the arrival number of the last book message before the row, or null if there was none.
    """
    rows = union_by_name(
        [
            messages.drop("event_ts", "ingest_ts"),
            probes.selectExpr("*", f"{PROBE} AS kind"),
        ]
    )
    books = _replay_in_slices(
        rows.selectExpr("*", f"kind = {PROBE} AS wanted"), seeds, changes=False
    )
    return books.select(*probes.columns, "book_arrival_no", *SIDES)


def attach_quotes(
    probes: DataFrame, messages: DataFrame, seeds: DataFrame | None = None
) -> DataFrame:
    """Like `attach_books`, but attach only the best YES bid and ask of each book."""
    return attach_books(probes, messages, seeds).selectExpr(
        *probes.columns,
        "book_arrival_no",
        f"{best_bid('yes_bids')} AS yes_bid",
        f"{opposite_price(best_bid('no_bids'))} AS yes_ask",
    )


def compute_final_books(
    messages: DataFrame, seeds: DataFrame | None = None
) -> DataFrame:
    """Return each market's book and position after its last message, for use as the next batch's seeds."""
    rows = messages.selectExpr("*", f"0 AS {SLICE_COLUMN}")
    return _compute_slice_end_books(_union_seeds(rows, seeds)).select(
        "market_id", *POSITION_COLUMNS, *SIDES
    )


def update_book_state(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Run `compute_final_books` seeded with the current state, and add the updated offset of each source."""
    offset_exprs = {
        name: f"max(coalesce({name}, {expr}))" for name, expr in _SOURCE_OFFSETS.items()
    }
    offsets = summarize(
        union_by_name([messages, state.select("market_id", *_SOURCE_OFFSETS)]),
        ["market_id"],
        **offset_exprs,
    )
    return compute_final_books(messages, state).join(offsets, "market_id")


def last_books(
    snapshots: DataFrame, markets: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest snapshot per `market_id` in `markets`. Needs `week_start`, and `order_by` must end in `id`.

    The latest rows are identified from the narrow columns alone. Their weeks and ids are then broadcast to a second
    scan, which prunes all other weeks and filters out all other ladders as it reads. If there are too many markets
    to broadcast, each task reduces its own rows instead.
    """
    market_ids = markets.select("market_id")
    if market_ids.count() > _MAX_BOOKS_FETCHED:
        return last_per_key(snapshots, ["market_id"], order_by).join(
            market_ids, "market_id", "left_semi"
        )
    join_keys = ["week_start", "market_id", "id"]
    combined = union_by_name([snapshots, market_ids.selectExpr("*", "1 AS wanted")])
    latest_per_market = summarize(
        combined,
        ["market_id"],
        last=f"max(struct({', '.join(order_by)}, week_start))",
        wanted="count(wanted)",
    )
    latest_keys = latest_per_market.filter("wanted > 0").select(
        "market_id", "last.week_start", "last.id"
    )
    return last_per_key(
        snapshots.join(broadcast(latest_keys), join_keys, "left_semi"),
        ["market_id"],
        order_by,
    )


def get_latest_stored_books(snapshots: DataFrame, markets: DataFrame) -> DataFrame:
    """Return the most recently stored book of each given market as a seed, regardless of exchange timestamps."""
    offsets = summarize(
        snapshots,
        ["market_id"],
        **{name: f"max({expr})" for name, expr in _SOURCE_OFFSETS.items()},
    )
    latest_books = last_books(
        snapshots, markets, [*POSITION_COLUMNS, "ingest_ts", "id"]
    )
    return latest_books.selectExpr(
        "market_id", *POSITION_COLUMNS, *CANONICAL_SIDES
    ).join(offsets, "market_id")


def may_overlap(messages: DataFrame, seeds: DataFrame) -> bool:
    """Check whether any seed is at or past the first message. Usually none is, so `flag_processed_messages` can be skipped."""
    return not seeds.filter(
        col("arrival_no") >= messages.selectExpr("min(arrival_no)").scalar()
    ).isEmpty()


def flag_processed_messages(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Flag messages at or before their market's book position (`passed`) and their source's offset (`loaded`)."""
    position = f"struct({', '.join(POSITION_COLUMNS)})"
    offsets = state.filter("arrival_no IS NOT NULL").selectExpr(
        "market_id", f"{position} AS _reached", *_SOURCE_OFFSETS
    )
    return join_lookup(messages, offsets, "market_id", "left").selectExpr(
        *messages.columns,
        f"({position} <= _reached) IS TRUE AS passed",
        "(arrival_no <= IF(item_no < 0, last_frame_no, last_poll_no)) IS TRUE AS loaded",
    )


def _union_seeds(
    sliced: DataFrame, seeds: DataFrame | None, seed_slice: int = 0
) -> DataFrame:
    if seeds is None:
        return sliced
    seed_rows = seeds.selectExpr(
        "market_id",
        *POSITION_COLUMNS,
        *SIDES,
        f"{SEED} AS kind",
        f"{seed_slice} AS {SLICE_COLUMN}",
    )
    return union_by_name([sliced, seed_rows])


def _replay_in_slices(
    messages: DataFrame, seeds: DataFrame | None, changes: bool
) -> DataFrame:
    """Replay all markets in one shuffle. Each slice of a hot market is replayed independently from its own seed."""
    timeline = Timeline(messages, ["market_id"], POSITION_COLUMNS)
    rows = timeline.sliced(messages)
    if timeline.has_hot_keys:
        hot_rows = _union_seeds(rows, seeds, seed_slice=-1).filter(timeline.is_hot)
        slice_seeds = (
            _compute_slice_end_books(hot_rows)
            .filter("next_slice IS NOT NULL")
            .selectExpr(
                "market_id",
                "book_arrival_no AS arrival_no",
                *SIDES,
                f"{SEED} AS kind",
                f"next_slice AS {SLICE_COLUMN}",
            )
        )
        rows = union_by_name([rows, slice_seeds])
        seeds = None if seeds is None else seeds.filter(f"NOT {timeline.is_hot}")
    group = ["market_id", SLICE_COLUMN]
    # Set the partition count explicitly: AQE coalescing cannot know that books are far larger than their messages.
    max_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, 1 + timeline.row_count // _MIN_MESSAGES_PER_TASK
    )
    ordered = (
        _union_seeds(rows, seeds)
        .repartition(num_partitions, *group)
        .sortWithinPartitions(*group, *POSITION_COLUMNS)
    )
    return _replay(ordered, group, changes)


def _compute_slice_end_books(sliced: DataFrame) -> DataFrame:
    """Return the book at the end of each slice, with the number of the next slice.

    Within a slice, only the last snapshot and the last delta of each level affect the result. An aggregation selects
    those first, so the rows a task replays are bounded by the price levels in use rather than by message volume.
    """
    projected = sliced.select(
        "market_id",
        SLICE_COLUMN,
        "kind",
        "side",
        "price",
        *POSITION_COLUMNS,
        "qty",
        *SIDES,
    )
    compacted = last_per_key(
        projected, ["market_id", SLICE_COLUMN, "kind", "side", "price"]
    )
    order_by = [SLICE_COLUMN, *POSITION_COLUMNS]
    flagged = compacted.selectExpr(
        "*",
        f"lead({SLICE_COLUMN}) OVER (PARTITION BY market_id ORDER BY {', '.join(order_by)}) AS next_slice",
    ).selectExpr("*", f"NOT next_slice <=> {SLICE_COLUMN} AS wanted")
    return _replay(
        flagged.sortWithinPartitions("market_id", *order_by),
        ["market_id"],
        changes=False,
    )


def _replay(ordered: DataFrame, group: list[str], changes: bool) -> DataFrame:
    ladder_exprs = [
        f"""CAST(IF(side = '{side}', array(struct(price, qty)), coalesce({side}_bids, {EMPTY_LADDER})) AS {LADDER})
            AS {side}_bids"""
        for side in ("yes", "no")
    ]
    rows = ordered.selectExpr(
        "* EXCEPT (side, price, qty, yes_bids, no_bids, wanted)",
        *ladder_exprs,
        "wanted IS TRUE AS wanted",
        f"IF(kind = {PROBE}, NULL, arrival_no) AS book_arrival_no",
    )
    schema = StructType(
        [StructField(field.name, field.dataType) for field in rows.schema]
    )
    return rows.mapInArrow(
        partial(replay_batches, group=group, changes=changes), schema
    )


def explode_level_writes(messages: DataFrame) -> DataFrame:
    """Return one row per level that a message sets or deletes: one per delta, and one per distinct snapshot level."""
    snapshot_levels = ", ".join(
        f"transform({normalize_ladder(side + '_bids')}, level -> struct('{side}' AS side, level.price, level.qty))"
        for side in ("yes", "no")
    )
    passthrough_columns = [
        column
        for column in messages.columns
        if column not in ("side", "price", "qty", *SIDES)
    ]
    levels = f"IF(kind = {DELTA}, array(struct(side, price, qty)), concat({snapshot_levels}))"
    writes = messages.selectExpr(
        *passthrough_columns, f"inline({levels}) AS (side, price, qty)"
    )
    return writes.selectExpr("*", f"kind = {DELTA} AND qty = 0 AS is_delete")


def compute_level_lifetimes(messages: DataFrame) -> DataFrame:
    """Return the validity interval of every level a message sets, and how it ended: snapshot, delete, update or open."""
    end_template = "struct(arrival_no, ingest_ts, {} AS ended_by)"
    snapshot_end = end_template.format("'snapshot'")
    with_next_snapshot = Timeline(messages, ["market_id"], POSITION_COLUMNS).backward(
        messages,
        next_snapshot=latest(
            f"IF(kind = {SNAPSHOT}, {snapshot_end}, NULL)", exclusive=True
        ),
    )
    end_reason = f"CASE WHEN kind = {SNAPSHOT} THEN 'snapshot' WHEN is_delete THEN 'delete' ELSE 'update' END"
    levels = Timeline(
        explode_level_writes(messages), ["market_id", "side", "price"], POSITION_COLUMNS
    ).backward(
        explode_level_writes(with_next_snapshot),
        next_write=adjacent_value(end_template.format(end_reason)),
    )
    lifetimes = levels.filter("NOT is_delete").selectExpr(
        "*", "least(next_snapshot, next_write) AS ending"
    )
    return lifetimes.selectExpr(
        "arrival_no AS from_arrival_no",
        "side",
        "price",
        "market_id",
        "qty",
        "ingest_ts AS from_ts",
        "ending.arrival_no AS to_arrival_no",
        "ending.ingest_ts AS to_ts",
        "coalesce(ending.ended_by, 'open') AS ended_by",
    )
