"""Expected results for each job over raw ingested data, computed row by row in plain Python."""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby, pairwise

import pyarrow.parquet as pq

from tests.support.wire import (
    EPOCH,
    LIST_ENDPOINTS,
    MESSAGE_TYPES,
    FIELD_SPECS,
    Record,
    page_items,
    parse_object,
)

SNAPSHOT, DELTA, TRADE, LIFECYCLE = MESSAGE_TYPES
PRICE_FIELDS = (
    "yes_bid_dollars",
    "yes_ask_dollars",
    "no_bid_dollars",
    "no_ask_dollars",
    "last_price_dollars",
)
SIZE_FIELDS = ("volume_fp", "volume_24h_fp", "open_interest_fp")
CATALOG_TABLE_BY_TYPE = {
    "series": "market_series",
    "event": "market_events",
    "market": "markets",
}


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(row, *names):
    return tuple(row[name] for name in names)


def ladder_to_json(ladder):
    return json.dumps(
        [
            [f"{price:.4f}", f"{qty:.2f}"]
            for price, qty in sorted(ladder.items(), reverse=True)
        ]
    )


def checksum(book):
    return hashlib.sha256(
        f'{{"n": {ladder_to_json(book["no"])}, "y": {ladder_to_json(book["yes"])}}}'.encode()
    ).hexdigest()


def delta_side(delta):
    return "yes" if delta["side"] == "yes" else "no"


def snapshot_levels(snapshot, side):
    return snapshot[
        f"{side}_dollars_fp" if snapshot.type == SNAPSHOT else f"{side}_dollars"
    ]


def apply(book, message):
    """Return the order book after applying a snapshot or delta message."""
    if message.type != DELTA:
        return {side: dict(snapshot_levels(message, side)) for side in ("yes", "no")}
    book = {side: dict((book or {}).get(side, {})) for side in ("yes", "no")}
    book[delta_side(message)][message["price_dollars"]] = message["delta_fp"]
    if message["delta_fp"] == 0:
        del book[delta_side(message)][message["price_dollars"]]
    return book


def book_time(message):
    return (
        message["ts_ms"]
        if message["ts_ms"] not in (None, EPOCH)
        else message["received_ts"]
    )


def best(ladder):
    return max((price for price, qty in ladder.items() if qty > 0), default=None)


def trade_key(trade):
    return trade["trade_id"], trade["ts_ms"] or trade["created_time"]


def trade_row(trade):
    values = select_fields(
        trade, "received_ts", "yes_price_dollars", "no_price_dollars", "count_fp"
    )
    side = trade["taker_outcome_side"] or trade["taker_side"] or ""
    return (
        *trade_key(trade),
        trade.ticker,
        *values,
        side,
        trade["taker_book_side"] or "",
        trade["is_block_trade"],
    )


def source(record):
    return "feed" if record.item_no < 0 else "poll"


def is_tagged(item):
    return item.type == "series" and bool(
        {"Esports", "Video games"} & set(item["tags"])
    )


def outcome(record):
    """Return the settlement result, value and timestamp from a feed message or sweep item, or None."""
    if record.type == LIFECYCLE and record["event_type"] == "settled":
        value = record["settlement_value"]
        settled_ts = record["settled_ts"]
    elif (
        record.type == "market"
        and select_fields(record, "caller", "status") == ("sweep", "finalized")
        and record["result"] is not None
    ):
        value = record["last_price_dollars"]
        settled_ts = record["close_time"] and record["close_time"].replace(
            microsecond=0
        )
    else:
        return None
    return record["result"] or "unknown", value, settled_ts or record["received_ts"]


class ReferenceQueries:
    """Reference implementations with one method per query, each producing the expected rows as tuples."""

    def __init__(self, data_dir):
        self._dir = data_dir
        self._frames = sorted(
            self._table("feed_frames"), key=lambda row: row["arrival_no"]
        )
        self._pages = sorted(
            self._table("rest_pages"), key=lambda row: row["arrival_no"]
        )
        self._envelopes = [
            Record(frame, -1, "envelope", parse_object(frame["raw"]))
            for frame in self._frames
        ]
        self._messages = [
            Record(e.landed | e.fields, -1, e["type"], e["msg"])
            for e in self._envelopes
            if e["type"] in MESSAGE_TYPES
        ]
        self._items = [item for page in self._pages for item in page_items(page)]
        self._markets = self._by_ticker("markets")
        self._tickers = {
            market["id"]: ticker for ticker, market in self._markets.items()
        }

    def _table(self, name):
        return pq.read_table(f"{self._dir}/{name}.parquet").to_pylist()

    def _by_ticker(self, table):
        return {row["ticker"]: row for row in self._table(table)}

    def _valid(self, *types, callers=None):
        records = [
            r for r in self._messages + self._items if r.fields and r.type in types
        ]
        return sorted(
            (r for r in records if not callers or r["caller"] in (None, *callers)),
            key=lambda r: r.position,
        )

    def _watched(self, *types, callers=None):
        return [
            record
            for record in self._valid(*types, callers=callers)
            if record.ticker in self._markets
        ]

    def _id(self, record):
        return self._markets[record.ticker]["id"]

    def feed_route(self):
        routes = {
            SNAPSHOT: "book",
            DELTA: "book",
            TRADE: "trade",
            LIFECYCLE: "lifecycle",
            None: "dropped",
        }
        return [
            (
                e["arrival_no"],
                routes.get(e["type"], "ignored"),
                *select_fields(e, "type", "sid", "seq"),
            )
            for e in self._envelopes
        ]

    def record_quarantine(self):
        invalid = [
            ("frame", e, "json" if e.sent is None else "envelope")
            for e in self._envelopes
            if not e.fields
        ]
        invalid += [("frame", m, "message") for m in self._messages if not m.fields]
        invalid += [
            ("page", Record(p, -1, None, None), "json")
            for p in self._pages
            if parse_object(p["raw"]) is None
        ]
        invalid += [("page", item, "item") for item in self._items if not item.fields]
        return [
            (origin, *record.position, stage, record["received_ts"])
            for origin, record, stage in invalid
        ]

    def detect_schema_drift(self):
        return [
            (record.type, *record.position, name, record["received_ts"])
            for record in self._envelopes + self._messages + self._items
            if record.fields
            for name in set(record.sent)
            - {name for name, _, _ in FIELD_SPECS[record.type]}
        ]

    def _subscriptions(self):
        sequenced = [
            e
            for e in self._envelopes
            if None not in select_fields(e, "run_id", "sid", "seq")
        ]
        return group_rows(sequenced, lambda e: select_fields(e, "run_id", "sid"))

    def detect_sequence_gaps(self):
        return [
            (
                curr["arrival_no"],
                *key,
                prev["seq"],
                curr["seq"],
                curr["seq"] - prev["seq"] - 1,
                curr["received_ts"],
            )
            for key, frames in self._subscriptions().items()
            for prev, curr in pairwise(frames)
            if curr["seq"] > prev["seq"] + 1
        ]

    def stream_subscription_health(self):
        for key, frames in self._subscriptions().items():
            diffs = [curr["seq"] - prev["seq"] for prev, curr in pairwise(frames)]
            gaps = [diff - 1 for diff in diffs if diff > 1]
            yield *key, len(frames), len(gaps), sum(gaps), diffs.count(0), sum(
                d < 0 for d in diffs
            ), frames[-1]["seq"]

    def quality_log(self):
        stored = Counter(
            (event["ts"].date(), event["event_type"])
            for event in self._table("quality_events")
        )
        checks = {
            "validation": self.record_quarantine,
            "schema_drift": self.detect_schema_drift,
            "gap": self.detect_sequence_gaps,
        }
        new = Counter(
            (row[-1].date(), event_type)
            for event_type, check in checks.items()
            for row in check()
        )
        return [(*key, stored[key], new[key]) for key in stored | new]

    def heavy_feed_markets(self):
        day_tickers = [
            (e["received_ts"].date(), e["msg"].get("market_ticker"))
            for e in self._envelopes
            if e.fields
        ]
        counts = Counter(key for key in day_tickers if type(key[1]) is str)
        totals = Counter(day for day, _ in counts.elements())
        return [
            (day, ticker, totals[day], count)
            for (day, ticker), count in counts.items()
            if 200 * count >= totals[day]
        ]

    def unwatched_tickers(self):
        for ticker, frames in group_rows(
            self._valid(*MESSAGE_TYPES), lambda m: m.ticker
        ).items():
            if ticker not in self._markets:
                counts = Counter(m.type for m in frames)
                times = [m["received_ts"] for m in frames]
                normalized_match = min(
                    (
                        t
                        for t in self._markets
                        if t.strip(" ").upper() == ticker.strip(" ").upper()
                    ),
                    default=None,
                )
                yield ticker, counts[SNAPSHOT] + counts[DELTA], counts[TRADE], counts[
                    LIFECYCLE
                ], min(times), max(times), normalized_match

    def resolve_markets(self):
        groups = group_rows(
            self._watched(*MESSAGE_TYPES), lambda m: (m.ticker, self._id(m), m.type)
        )
        return [
            (*key, len(frames), frames[-1]["arrival_no"])
            for key, frames in groups.items()
        ]

    def lifecycle_decode(self):
        ts_fields = "received_ts open_ts close_ts determination_ts settled_ts"
        fields = f"event_type {ts_fields} result settlement_value is_deactivated"
        return [
            (m["arrival_no"], self._id(m), m.ticker, *select_fields(m, *fields.split()))
            for m in self._watched(LIFECYCLE)
        ]

    def stream_market_status(self):
        transitions = {
            "activated": "active",
            "deactivated": "inactive",
            "determined": "determined",
            "settled": "finalized",
        }
        for ticker, frames in group_rows(
            self._watched(LIFECYCLE), lambda m: m.ticker
        ).items():
            status, result, close_time = select_fields(
                self._markets[ticker], "status", "result", "close_time"
            )
            for m in frames:
                status = transitions.get(m["event_type"], status)
                result = m["result"] or result
                close_time = m["close_ts"] or close_time
            yield ticker, status, result, close_time, len(frames), frames[-1][
                "received_ts"
            ]

    def channel_progress(self):
        sequenced = [
            m for m in self._watched(SNAPSHOT, DELTA, TRADE) if m["seq"] is not None
        ]
        latest = {
            (self._id(m), TRADE if m.type == TRADE else DELTA): m for m in sequenced
        }
        return [(*key, m["seq"], m["received_ts"]) for key, m in latest.items()]

    def _listings(self):
        return group_rows(
            (page for page in self._pages if page["endpoint"] in LIST_ENDPOINTS),
            lambda page: page["request_id"],
        )

    @staticmethod
    def _next_cursor(page):
        cursor = (parse_object(page["raw"]) or {}).get("cursor")
        return cursor if page_items(page) and type(cursor) is str and cursor else None

    def page_flatten(self):
        key_field = {"polled_trade": "trade_id", "event": "event_ticker"}
        for request_id, pages in self._listings().items():
            items = []
            for _, (page, *_) in sorted(
                group_rows(pages, lambda page: page["page_no"]).items()
            ):
                items += page_items(page)
                if not self._next_cursor(page):
                    break
            for index, item in enumerate(items):
                key = (
                    item.sent.get(key_field.get(item.type, "ticker"))
                    if type(item.sent) is dict
                    else None
                )
                yield request_id, index, *select_fields(
                    item.landed, "page_no", "endpoint"
                ), (key if type(key) is str else None)

    def cursor_chain_audit(self):
        for request_id, pages in self._listings().items():
            pages_by_cursor = group_rows(
                pages, lambda page: (page["params"] or {}).get("cursor")
            )
            visited, cursor, status = {}, None, None
            while not status:
                if cursor not in pages_by_cursor:
                    status = "broken" if visited else "no_start"
                elif cursor in visited:
                    status = "loop"
                else:
                    page = visited[cursor] = pages_by_cursor[cursor][0]
                    cursor = self._next_cursor(page)
                    status = (
                        "unreadable"
                        if parse_object(page["raw"]) is None
                        else None if cursor else "complete"
                    )
            yield request_id, status, len(pages), len(visited), sum(
                len(page_items(page)) for page in visited.values()
            )

    def constraint_rejects(self):
        for table in (
            "market_updates",
            "orderbook_snapshots",
            "trades",
            "settlements",
            "quality_events",
        ):
            for row in self._table(table):
                if (
                    row["market_id"] is not None
                    and row["market_id"] not in self._tickers
                ):
                    yield table, row["id"], -1, "market_id", str(row["market_id"])
        valid_run_ids = {None} | {
            run["run_id"]
            for run in self._table("run_records")
            if run["kind"] == "start"
        }
        for request_no, run_id in {
            select_fields(row, "request_no", "run_id")
            for row in self._table("request_records")
        }:
            if run_id not in valid_run_ids:
                yield "request_records", request_no, -1, "run_id", str(run_id)
        for parent, children in (
            ("series", ("event", "market")),
            ("event", ("market",)),
        ):
            parent_keys = {
                None,
                "",
                *self._by_ticker(CATALOG_TABLE_BY_TYPE[parent]),
                *(item.ticker for item in self._valid(parent)),
            }
            for item in self._valid(*children):
                if item[f"{parent}_ticker"] not in parent_keys:
                    yield "rest_pages", *item.position, f"{parent}_ticker", item[
                        f"{parent}_ticker"
                    ]

    def _found(self):
        """Yield each discovered catalog item with its series ticker."""
        first_seen = {}
        for item in self._valid(*CATALOG_TABLE_BY_TYPE, callers=["discovery"]):
            if item.type == "series":
                series = item.ticker
                is_discovered = is_tagged(item)
            else:
                series = item["series_ticker"] or (
                    item.param("series_ticker") if item.type == "event" else None
                )
                parent = first_seen.get(
                    ("series", series)
                    if item.type == "event"
                    else ("event", item["event_ticker"])
                )
                is_open = item["status"] == "open" or (item.type, item["status"]) == (
                    "market",
                    "active",
                )
                is_discovered = is_open and parent and parent[0] < item["arrival_no"]
                series = series or (parent and parent[1])
            if is_discovered:
                first_seen.setdefault(
                    (item.type, item.ticker), (item["arrival_no"], series)
                )
                yield item, series

    def catalog_discovery(self):
        stored = {
            kind: self._by_ticker(table)
            for kind, table in CATALOG_TABLE_BY_TYPE.items()
        }
        for (kind, ticker), entries in group_rows(
            self._found(), lambda entry: (entry[0].type, entry[0].ticker)
        ).items():
            times = entries[0][0]["received_ts"], entries[-1][0]["received_ts"]
            yield kind, ticker, entries[-1][1], len(
                entries
            ), *times, ticker not in stored[kind]

    def new_markets(self):
        new_entries = [
            (item, series)
            for item, series in self._found()
            if item.type == "market" and item.ticker not in self._markets
        ]
        for (item, series), *_ in group_rows(
            new_entries, lambda entry: entry[0].ticker
        ).values():
            yield item.ticker, *select_fields(
                item, "arrival_no", "received_ts", "event_ticker"
            ), series, *select_fields(item, "title", "close_time")

    stream_discovery = new_markets

    def catalog_decode(self):
        for item in self._valid(*CATALOG_TABLE_BY_TYPE):
            metadata = select_fields(
                item, "series_ticker", "title", "status", "open_time", "close_time"
            )
            tags = "|".join(item["tags"]) if item.type == "series" else None
            yield *item.position, item.type, item.ticker, *metadata, tags, *select_fields(
                item, *PRICE_FIELDS, *SIZE_FIELDS
            )

    def series_by_tags(self):
        latest = {
            item.ticker: item for item in filter(is_tagged, self._valid("series"))
        }
        return [
            (
                *select_fields(s, "ticker", "title", "category"),
                "|".join(s["tags"]),
                s["received_ts"],
            )
            for s in latest.values()
        ]

    def _upsert(self, table, updates, insert_only_columns):
        rows = {
            ticker: row | {"action": "kept"}
            for ticker, row in self._by_ticker(table).items()
        }
        for item, overrides in updates:
            new = (
                item.fields | overrides | {"ticker": item.ticker, "action": "inserted"}
            )
            new |= dict.fromkeys(("ingest_ts", "last_seen_ts"), item["received_ts"])
            if existing := rows.get(item.ticker):
                new |= {
                    column: existing[column]
                    for column in ("ingest_ts", *insert_only_columns)
                }
                new["action"] = existing["action"].replace("kept", "updated")
            rows[item.ticker] = new
        return rows.values()

    def series_upsert(self):
        json_fields = ("settlement_sources", "additional_metadata")
        to_json = json.JSONEncoder(separators=(",", ":"), ensure_ascii=False).encode
        tagged = filter(is_tagged, self._valid("series"))
        updates = [
            (
                item,
                {
                    name: to_json(item[name]) if item[name] else None
                    for name in json_fields
                },
            )
            for item in tagged
        ]
        for row in self._upsert("market_series", updates, ()):
            row["tags"] = "|".join(tag for tag in row["tags"] if tag is not None)
            yield select_fields(
                row,
                "ticker",
                "title",
                "category",
                "tags",
                "frequency",
                *json_fields,
                "ingest_ts",
                "last_seen_ts",
                "action",
            )

    def event_upsert(self):
        events = [
            (item, item["series_ticker"] or item.param("series_ticker"))
            for item in self._valid("event")
        ]
        rows = self._upsert(
            "market_events",
            [(item, {"series_ticker": s}) for item, s in events if s],
            ["series_ticker"],
        )
        columns = "ticker series_ticker title category status open_time close_time ingest_ts last_seen_ts action"
        return [select_fields(row, *columns.split()) for row in rows]

    def market_upsert(self):
        series_by_event = {ticker: series for ticker, series, *_ in self.event_upsert()}
        updates = [
            (
                item,
                {
                    "series_ticker": series,
                    "id": 1
                    + int(hashlib.sha256(item.ticker.encode()).hexdigest()[:15], 16),
                },
            )
            for item in self._valid(
                "market", callers=["discovery", "metadata", "backfill"]
            )
            if (
                series := item["series_ticker"]
                or series_by_event.get(item["event_ticker"])
            )
        ]
        ts_columns = "open_time close_time ingest_ts last_seen_ts"
        columns = f"ticker id event_ticker series_ticker title status result {ts_columns} action"
        return [
            select_fields(row, *columns.split())
            for row in self._upsert("markets", updates, ["id", "event_ticker"])
        ]

    def metadata_poll(self):
        return [
            (
                *item.position,
                self._id(item),
                item.ticker,
                *select_fields(
                    item, "received_ts", "status", "result", *PRICE_FIELDS, *SIZE_FIELDS
                ),
            )
            for item in self._watched("market", callers=["metadata"])
        ]

    def _stored_books(self):
        books = {}
        for row in sorted(
            self._table("orderbook_snapshots"),
            key=lambda row: select_fields(row, "ingest_ts", "id"),
        ):
            levels = {
                side: [
                    select_fields(level, "price", "qty")
                    for level in row[f"{side}_bids"]
                    if level
                ]
                for side in ("yes", "no")
            }
            books[self._tickers.get(row["market_id"])] = {
                s: dict(p for p in levels[s] if None not in p) for s in levels
            }
        return books

    @staticmethod
    def _changes(messages, books):
        for message in messages:
            prev_book = books.get(message.ticker)
            books[message.ticker] = apply(prev_book, message)
            if books[message.ticker] != prev_book:
                yield message, books[message.ticker]

    @staticmethod
    def _book_row(m, book):
        ladders = ladder_to_json(book["yes"]), ladder_to_json(book["no"])
        return (
            m["arrival_no"],
            m.ticker,
            book_time(m),
            m["received_ts"],
            *ladders,
            checksum(book),
        )

    def book_history(self):
        return [
            self._book_row(*change)
            for change in self._changes(self._watched(SNAPSHOT, DELTA), {})
        ]

    stream_book_history = book_history

    def book_history_resume(self):
        return [
            self._book_row(*change)
            for change in self._changes(
                self._watched(SNAPSHOT, DELTA), self._stored_books()
            )
        ]

    def book_polled_history(self):
        messages = self._watched(SNAPSHOT, DELTA, "polled_book", callers=["book_poll"])
        return [
            (source(message), *self._book_row(message, book))
            for message, book in self._changes(messages, {})
        ]

    def book_decode(self):
        for m in self._watched(SNAPSHOT, DELTA, "polled_book", callers=["book_poll"]):
            if m.type == DELTA:
                kind = "delta"
                payload = (delta_side(m), m["price_dollars"], m["delta_fp"], None, None)
            else:
                sides = (
                    [
                        [f"{price:.4f}", f"{qty:.2f}"]
                        for price, qty in snapshot_levels(m, side)
                    ]
                    for side in ("yes", "no")
                )
                kind = "snapshot"
                payload = (None, None, None, *map(json.dumps, sides))
            yield source(m), m["arrival_no"], self._id(m), kind, book_time(m), m[
                "received_ts"
            ], *payload

    def book_ladders(self):
        books = {}
        messages = self._watched(SNAPSHOT, DELTA)
        list(self._changes(messages, books))
        last_arrival = {m.ticker: m["arrival_no"] for m in messages}
        return [
            (
                ticker,
                last_arrival[ticker],
                ladder_to_json(book["yes"]),
                ladder_to_json(book["no"]),
            )
            for ticker, book in books.items()
        ]

    def book_level_lifetimes(self):
        open_levels = defaultdict(dict)
        for m in self._watched(SNAPSHOT, DELTA):
            levels = open_levels[m.ticker]
            closed_keys = (
                list(levels)
                if m.type == SNAPSHOT
                else levels.keys() & {(delta_side(m), m["price_dollars"])}
            )
            close_reason = (
                "snapshot"
                if m.type == SNAPSHOT
                else "update" if m["delta_fp"] else "delete"
            )
            yield from [
                (*levels.pop(key), m["arrival_no"], m["received_ts"], close_reason)
                for key in closed_keys
            ]
            for side, ladder in apply(None, m).items():
                for price, qty in ladder.items():
                    levels[side, price] = (
                        m["arrival_no"],
                        side,
                        price,
                        m.ticker,
                        qty,
                        m["received_ts"],
                    )
        yield from (
            (*level, None, None, "open")
            for levels in open_levels.values()
            for level in levels.values()
        )

    def book_resync_audit(self):
        books, delta_counts = {}, {}
        for m in self._watched(SNAPSHOT, DELTA):
            prev_book, books[m.ticker] = books.get(m.ticker), apply(
                books.get(m.ticker), m
            )
            if m.type == SNAPSHOT and m.ticker in delta_counts:
                old, new = (
                    {(s, p): q for s in book for p, q in book[s].items()}
                    for book in (prev_book, books[m.ticker])
                )
                unchanged = len(old.items() & new.items())
                counts = (
                    len(new.keys() - old),
                    len(old.keys() - new),
                    len(old.keys() & new) - unchanged,
                    unchanged,
                )
                yield m["arrival_no"], m.ticker, delta_counts[
                    m.ticker
                ], *counts, old == new
            if m.type == SNAPSHOT or m.ticker in delta_counts:
                delta_counts[m.ticker] = (
                    0 if m.type == SNAPSHOT else delta_counts[m.ticker] + 1
                )

    def book_gap_exposure(self):
        gaps = group_rows(self.detect_sequence_gaps(), lambda gap: gap[1:3])
        for ticker, messages in group_rows(
            self._watched(SNAPSHOT, DELTA), lambda m: m.ticker
        ).items():
            snapshot_no, affected = float("-inf"), []
            for m in messages:
                if m.type == SNAPSHOT:
                    snapshot_no = m["arrival_no"]
                elif any(
                    snapshot_no < gap[0] <= m["arrival_no"]
                    for gap in gaps[select_fields(m, "run_id", "sid")]
                ):
                    affected.append(m["arrival_no"])
            if delta_count := sum(m.type == DELTA for m in messages):
                yield ticker, delta_count, len(affected), min(
                    affected, default=None
                ), max(affected, default=None)

    def stream_market_silences(self):
        now = max((frame["received_ts"] for frame in self._frames), default=None)
        timeout = timedelta(seconds=1800)
        for ticker, messages in group_rows(
            self._watched(SNAPSHOT, DELTA), lambda m: m.ticker
        ).items():
            open_time, close_time = select_fields(
                self._markets[ticker], "open_time", "close_time"
            )
            for start, end in pairwise(
                [*sorted({m["received_ts"] for m in messages}), None]
            ):
                if (
                    (end or now) - start > timeout
                    and open_time
                    and close_time
                    and open_time <= start + timeout <= close_time
                ):
                    yield ticker, start, start + timeout, end

    def _new_trades(self, records, against_store=True):
        stored_keys = (
            {
                select_fields(row, "trade_id", "event_ts")
                for row in self._table("trades")
            }
            if against_store
            else set()
        )
        return [
            first
            for key, (first, *_) in group_rows(records, trade_key).items()
            if key not in stored_keys
        ]

    def trade_normalize(self):
        return [
            (source(t), *t.position, *trade_row(t))
            for t in self._valid(TRADE, "polled_trade", callers=["trade_poll"])
        ]

    def trade_ingest(self):
        records = self._watched(TRADE, "polled_trade", callers=["trade_poll"])
        return [
            (*trade_row(trade), self._id(trade), source(trade))
            for trade in self._new_trades(records)
        ]

    def stream_trades(self):
        return [
            (*trade_row(trade), self._id(trade))
            for trade in self._new_trades(self._watched(TRADE))
        ]

    def trade_backfill(self):
        tickers = {
            *self._markets,
            *(row[0] for row in self.settlement_backfill() if row[-1] != "orphan"),
        }
        records = [
            t
            for t in self._valid("polled_trade")
            if t["endpoint"] == "/historical/trades" and t.ticker in tickers
        ]
        for trade in self._new_trades(records):
            day = trade_key(trade)[1].date()
            yield *trade_row(trade), day - timedelta(days=day.weekday())

    def trades_incremental(self):
        stored = self._table("trades")
        stored_keys = {select_fields(row, "trade_id", "event_ts") for row in stored}
        by_market = group_rows(stored, lambda row: row["market_id"])
        for ticker, items in group_rows(
            self._watched("polled_trade", callers=["trade_poll"]), lambda t: t.ticker
        ).items():
            initial_watermark = watermark = max(
                (row["event_ts"] for row in by_market[self._markets[ticker]["id"]]),
                default=None,
            )
            polls = group_rows(items, lambda t: t["request_id"])
            accepted = []
            for poll in polls.values():
                keys = [
                    key
                    for key in map(trade_key, poll)
                    if not watermark or key[1] >= watermark.replace(microsecond=0)
                ]
                watermark = max((ts for _, ts in keys), default=watermark)
                accepted += keys
            yield ticker, len(polls), len(accepted), len(items) - len(accepted), len(
                set(accepted) - stored_keys
            ), initial_watermark, watermark

    def trade_capture_audit(self):
        value_fields = ("yes_price_dollars", "no_price_dollars", "count_fp")
        for ticker, records in group_rows(
            self._valid(TRADE, "polled_trade", callers=["trade_poll"]),
            lambda t: t.ticker,
        ).items():
            feed, poll = (
                {t["trade_id"]: t for t in reversed(records) if source(t) == origin}
                for origin in ("feed", "poll")
            )
            matched = feed.keys() & poll
            ts_mismatches = sum(
                trade_key(feed[i]) != trade_key(poll[i]) for i in matched
            )
            value_mismatches = sum(
                select_fields(feed[i], *value_fields)
                != select_fields(poll[i], *value_fields)
                for i in matched
            )
            if poll:
                yield ticker, len(matched), len(feed) - len(matched), len(poll) - len(
                    matched
                ), ts_mismatches, value_mismatches

    def stream_trade_candles(self):
        trades = sorted(
            self._new_trades(self._watched(TRADE), against_store=False),
            key=lambda t: select_fields(t, "ts_ms", "arrival_no"),
        )
        for key, group in group_rows(
            trades, lambda t: (t.ticker, t["ts_ms"].replace(second=0, microsecond=0))
        ).items():
            prices = [t["yes_price_dollars"] for t in group]
            yield *key, prices[0], max(prices), min(prices), prices[-1], len(
                group
            ), sum(t["count_fp"] for t in group)

    def stream_trade_quotes(self):
        books, last_arrival, seen = {}, {}, set()
        for m in self._watched(SNAPSHOT, DELTA, TRADE):
            book = books.get(m.ticker, {"yes": {}, "no": {}})
            if m.type != TRADE:
                books[m.ticker], last_arrival[m.ticker] = (
                    apply(book, m),
                    m["arrival_no"],
                )
            elif trade_key(m) not in seen:
                seen.add(trade_key(m))
                ask = None if best(book["no"]) is None else 1 - best(book["no"])
                yield *trade_key(m), m.ticker, m["yes_price_dollars"], last_arrival.get(
                    m.ticker
                ), best(book["yes"]), ask

    def _outcome_rows(self, record_type, origin):
        settled = filter(outcome, self._watched(record_type))
        return [
            (self._id(r), r.ticker, *outcome(r), r["received_ts"], origin, *r.position)
            for r in settled
        ]

    def settlements_from_feed(self):
        return self._outcome_rows(LIFECYCLE, "feed")

    def settlements_from_sweep(self):
        return self._outcome_rows("market", "sweep")

    def _settle(self, *types):
        columns = ("result", "settlement_value", "settled_ts", "ingest_ts")
        rows = {
            row["market_id"]: (*select_fields(row, *columns), "stored")
            for row in self._table("settlements")
        }
        for record in filter(outcome, self._watched(*types)):
            ingest_ts = (
                rows[self._id(record)][3]
                if self._id(record) in rows
                else record["received_ts"]
            )
            rows[self._id(record)] = (
                *outcome(record),
                ingest_ts,
                "feed" if record.type == LIFECYCLE else "sweep",
            )
        return [(market_id, *row) for market_id, row in rows.items()]

    def settlement_capture(self):
        return self._settle(LIFECYCLE, "market")

    def stream_settlements(self):
        return self._settle(LIFECYCLE)

    def _winners(self):
        tagged_series = {
            item.ticker
            for item in self._valid("series", callers=["backfill"])
            if is_tagged(item)
        }
        markets = [
            item
            for item in self._valid("market", callers=["backfill"])
            if item.param("series_ticker") in tagged_series
        ]
        deduplicated = {
            item.ticker: item
            for item in sorted(markets, key=lambda item: item["endpoint"] == "/markets")
        }
        return [
            (item, item["series_ticker"] or item.param("series_ticker"))
            for item in deduplicated.values()
        ]

    def historical_markets(self):
        return [
            (
                item.ticker,
                item["event_ticker"],
                series,
                *select_fields(
                    item, "status", "result", "last_price_dollars", "endpoint"
                ),
            )
            for item, series in self._winners()
        ]

    def settlement_backfill(self):
        events = {
            *self._by_ticker("market_events"),
            *(item.ticker for item in self._valid("event", callers=["backfill"])),
        }
        settled = {
            self._tickers.get(row["market_id"]) for row in self._table("settlements")
        }
        for item, series in self._winners():
            upsert_action = "updated" if item.ticker in settled else "inserted"
            action = upsert_action if item["event_ticker"] in events else "orphan"
            if item["result"]:
                yield item.ticker, item["event_ticker"], series, *select_fields(
                    item, "result", "last_price_dollars", "received_ts"
                ), action

    def settlement_conflicts(self):
        reports = [
            ("stored", self._tickers.get(row["market_id"]), row)
            for row in self._table("settlements")
        ]
        reports += [
            ("feed" if r.type == LIFECYCLE else "sweep", r.ticker, r)
            for r in self._valid(LIFECYCLE, "market")
            if outcome(r)
        ]
        reports += [
            ("backfill", item.ticker, item)
            for item in self._valid("market", callers=["backfill"])
        ]
        outcomes_by_ticker = defaultdict(
            lambda: dict.fromkeys(("stored", "feed", "sweep", "backfill"), (None, None))
        )
        for origin, ticker, row in reports:
            if ticker is not None and row["result"] not in (None, "", "unknown"):
                outcomes_by_ticker[ticker][origin] = select_fields(
                    row,
                    "result",
                    (
                        "settlement_value"
                        if origin in ("stored", "feed")
                        else "last_price_dollars"
                    ),
                )
        for ticker, outcomes in outcomes_by_ticker.items():
            results, values = zip(*outcomes.values())
            conflicts = len(set(results) - {None}) > 1, len(set(values) - {None}) > 1
            if any(conflicts):
                yield ticker, *results, *values, *conflicts

    def _collected(self):
        """Simulate the collector in arrival order and return insert counts per table and the final market state."""
        discovered = {item.position for item, _ in self._found()}
        known_tickers = {
            kind: set(self._by_ticker(table))
            for kind, table in CATALOG_TABLE_BY_TYPE.items()
        }
        statuses = {
            ticker: market["status"] for ticker, market in self._markets.items()
        }
        results = {
            self._tickers.get(row["market_id"]): row["result"]
            for row in self._table("settlements")
        }
        trade_keys = {
            select_fields(row, "trade_id", "event_ts") for row in self._table("trades")
        }
        books = self._stored_books()
        checksums = {}
        inserts = defaultdict(Counter)
        for r in self._valid(
            *MESSAGE_TYPES,
            *CATALOG_TABLE_BY_TYPE,
            callers=["discovery", "metadata", "sweep"],
        ):
            if r.position in discovered:
                inserts[CATALOG_TABLE_BY_TYPE[r.type]][r.ticker] += (
                    r.ticker not in known_tickers[r.type]
                )
                known_tickers[r.type].add(r.ticker)
            if r.type in ("series", "event") or r.ticker not in known_tickers["market"]:
                continue
            if r.position in discovered or r["caller"] == "metadata":
                statuses[r.ticker] = r["status"]
                inserts["market_updates"][r.ticker] += r["caller"] == "metadata"
            elif r.type == TRADE:
                inserts["trades"][r.ticker] += trade_key(r) not in trade_keys
                trade_keys.add(trade_key(r))
            elif r.type in (SNAPSHOT, DELTA):
                for _, book in self._changes([r], books):
                    inserts["orderbook_snapshots"][r.ticker] += 1
                    checksums[r.ticker] = checksum(book)
            elif outcome(r):
                inserts["settlements"][r.ticker] += r.ticker not in results
                results[r.ticker] = outcome(r)[0]
        return inserts, statuses, checksums, results

    def collector_run(self):
        inserts = self._collected()[0]
        for table in (
            *CATALOG_TABLE_BY_TYPE.values(),
            "market_updates",
            "orderbook_snapshots",
            "trades",
            "settlements",
        ):
            stored_count = len(self._table(table))
            yield table, stored_count, inserts[table].total(), stored_count + inserts[
                table
            ].total(), len(+inserts[table])

    def collector_stream_restart(self):
        inserts, statuses, checksums, results = self._collected()
        for ticker, status in statuses.items():
            counts = (
                inserts[table][ticker]
                for table in ("orderbook_snapshots", "trades", "market_updates")
            )
            yield ticker, status, *counts, checksums.get(ticker), results.get(ticker)

    def stream_polled_books(self):
        messages = self._watched(SNAPSHOT, DELTA, "polled_book", callers=["book_poll"])
        for message, book in self._changes(messages, self._stored_books()):
            yield "poll" if message.type == "polled_book" else "feed", *self._book_row(
                message, book
            )

    def archive_refresh(self):
        def get_week_start(ts):
            return ts.date() - timedelta(days=ts.weekday())

        stored = group_rows(
            self._table("trades"), lambda trade: get_week_start(trade["event_ts"])
        )
        backfilled = group_rows(self.trade_backfill(), lambda trade: trade[-1])
        for week in stored.keys() | backfilled.keys():
            stored_count = len(stored[week])
            new_count = len(backfilled[week])
            volume = sum(trade["quantity"] for trade in stored[week]) + sum(
                trade[6] for trade in backfilled[week]
            )
            action = "live" if str(week) > "2023-01-07" else "archived"
            if stored_count and str(week) <= "2022-12-24":
                action = "refreshed" if new_count else "kept"
            yield week, action, stored_count, new_count, stored_count + new_count, volume, (
                None if action == "live" else stored_count + new_count
            )

    def stream_monitor_service(self):
        ticks = [
            datetime(2025, 12, 24, 18, 20, tzinfo=UTC) + timedelta(seconds=30 * n)
            for n in range(14 * 2880 + 1)
        ]
        failures = group_rows(
            [*self._failing_logs(ticks), *self._failing_markets(ticks)],
            lambda failure: failure[:3],
        )
        for (check_name, ticker, severity), group in failures.items():
            sorted_indices = sorted(index for *_, index in group)
            for _, run in groupby(
                enumerate(sorted_indices), lambda pair: pair[1] - pair[0]
            ):
                indices = [index for _, index in run]
                yield check_name, ticker, ticks[indices[0]], ticks[
                    indices[-1]
                ], severity, len(indices)

    def _failing_logs(self, ticks):
        request_log = {
            r["request_no"]: (r["ts"], r["status_code"] or 0)
            for r in self._table("request_records")
            if r["url"]
        }
        excluded = {
            item.position
            for item in self._items
            if item["caller"] not in ("discovery", "metadata", "sweep")
        }
        drift_times = [
            row[-1] for row in self.detect_schema_drift() if row[1:3] not in excluded
        ]
        time_series = [
            sorted(ts for ts, _ in request_log.values()),
            sorted(ts for ts, code in request_log.values() if code >= 400),
            sorted(ts for ts, code in request_log.values() if code == 429),
            sorted(
                drift_times
                + [
                    e["ts"]
                    for e in self._table("quality_events")
                    if e["event_type"] == "schema_drift"
                ]
            ),
        ]
        for index, tick in enumerate(ticks):
            start = tick - timedelta(hours=1)
            requests, failed, rate_limited, drifted = (
                bisect_right(ts, tick) - bisect_left(ts, start) for ts in time_series
            )
            if 20 * failed > requests:
                yield "api_failure_rate", "", (
                    "error" if 10 * failed > requests else "warning"
                ), index
            if rate_limited:
                yield "rate_limit_hits", "", (
                    "error" if rate_limited > 50 else "warning"
                ), index
            if drifted:
                yield "schema_drift", "", "warning", index

    def _failing_markets(self, ticks):
        discovered = {item.position for item, _ in self._found()}
        books = self._stored_books()
        states = defaultdict(
            list, {ticker: [(0, market)] for ticker, market in self._markets.items()}
        )
        snapshot_times = defaultdict(list)
        for row in self._table("orderbook_snapshots"):
            snapshot_times[self._tickers.get(row["market_id"])].append(row["ingest_ts"])
        for r in self._valid(
            SNAPSHOT, DELTA, "market", callers=["discovery", "metadata"]
        ):
            if (
                r.position in discovered
                or r["caller"] == "metadata"
                and r.ticker in states
            ):
                states[r.ticker].append((bisect_left(ticks, r["received_ts"]), r))
            elif r.type != "market" and r.ticker in states:
                snapshot_times[r.ticker] += [
                    r["received_ts"] for _ in self._changes([r], books)
                ]
        for ticker, history in states.items():
            times = sorted(snapshot_times[ticker])
            valid_to = len(ticks)
            for valid_from, state in reversed(history):
                status, open_time, close_time = select_fields(
                    state, "status", "open_time", "close_time"
                )
                if status in ("active", "initialized") and open_time and close_time:
                    start = max(valid_from, bisect_left(ticks, open_time))
                    end = min(valid_to, bisect_right(ticks, close_time))
                    for index in range(start, end):
                        snapshot_count = bisect_right(times, ticks[index])
                        age = (
                            (ticks[index] - times[snapshot_count - 1]).total_seconds()
                            if snapshot_count
                            else None
                        )
                        if age is None or age > 1800:
                            yield "stale_market", ticker, "warning", index
                        if age is not None and age > 300:
                            yield "ingestion_lag", ticker, (
                                "error" if age > 900 else "warning"
                            ), index
                valid_to = min(valid_to, valid_from)


QUERY_NAMES = [name for name in vars(ReferenceQueries) if not name.startswith("_")]
