"""Generate small synthetic tables for fuzz tests, with far more malformed data than production traffic.

Keys and timestamps are drawn from small pools, so ties, duplicates and boundary values are common. The data is also
skewed: one market, one subscription and one paginated request each account for over a third of their table's rows.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.support.made_up import NOW, write_tables

SERIES = ["S1", "S2", "S3", "S4", "S5"]
EVENTS = ["E1", "E2", "E3", "E4", "E5", "E6", "E7"]
STORED_TICKERS = [
    "HOT",
    "M2",
    "M3",
    "m3",
    "Ünï-4",
    "M5",
    "M6",
    "M7",
    "M8",
    "\U0001f3ae",
    "Ｍ11",
    "M'12",
]
TICKERS = [*STORED_TICKERS, "NEW1", "NEW2", "NEW3", " hot ", ""]
TEAMS = [
    "Ants",
    " ants ",
    "Bees",
    "İris",
    "Crows",
    "Deer",
    "Eels",
    "Föxes",
    "FÖXES",
    "",
    None,
]
STATUSES = [
    "active",
    "active",
    "open",
    "initialized",
    "inactive",
    "closed",
    "finalized",
    "finalized",
    "Active",
    "",
    None,
]
RESULTS = ["yes", "yes", "no", "no", "YES", "scalar", "unknown", "", None]

# Values of every JSON type, injected into random fields. Some may be valid for the field they replace.
EDGE_CASE_VALUES = [
    *(
        None,
        True,
        0,
        7,
        -1,
        1.0,
        0.5,
        2**63,
        253402300800,
        253402300799999,
        253402300800000,
    ),
    *(
        "",
        " ",
        "7",
        "007",
        "-7",
        "abc",
        "1e2",
        "NaN",
        " 1",
        "1\n",
        "true",
        "0.00004",
        "-0.001",
        "0.12345",
        "999999.99995",
    ),
    *(
        "9999999999.995",
        "2025-12-24",
        "2025-12-24T18:00:00",
        "2025-02-30T00:00:00Z",
        "2025-12-24T18:00+05:30",
    ),
    *(
        [],
        [[]],
        [None],
        ["a"],
        ["a", 1],
        [{}],
        [{}, None],
        [["0.5", "1"], None],
        [["0.5", 1]],
        [["0.5", ""]],
    ),
    *([["0.5", "1", "2"]], [["0.5", "1"], ["0.50", "0"]], {}, {"a": {"b": 1}}),
]


class _FuzzDataGenerator(random.Random):
    def one(self, *choices):
        return self.choice(choices)

    def hot(self, pool):
        return pool[0] if self.random() < 0.4 else self.choice(pool)

    def time(self, hours=6):
        return NOW + timedelta(
            minutes=5 * self.randint(-12 * hours, 4 * hours),
            microseconds=self.one(0, 0, 0, 1, -1, 500_000),
        )

    def fact_time(self):
        return self.time() - timedelta(
            days=self.one(*[0] * 12, 1, 1, 7, 21, 359, 366, 1094, 1096, 1102, -6, -40)
        )

    def millis(self):
        return self.one(
            0,
            *[
                int(NOW.timestamp()) * 1000
                + 400 * self.randint(0, 12)
                + 60_000 * self.randint(0, 2)
            ]
            * 20,
        )

    def price(self):
        return self.one(
            "0.01", "0.40", "0.4000", "0.45", "0.5", "0.55", "0.60", "0.99", "1.25"
        )

    def qty(self):
        return self.one("0", "0.00", "7", "7.00", "12.5", "12.5", "-3")

    def levels(self):
        return [[self.price(), self.qty()] for _ in range(self.one(0, 0, 1, 2, 5))]

    def spoil(self, record, probability=0.2):
        if self.random() < probability:
            key = self.choice(list(record))
            draw = self.random()
            if draw < 0.2:
                del record[key]
            else:
                record[
                    key if draw < 0.85 else self.one(key.upper(), "région", "a.b")
                ] = self.choice(EDGE_CASE_VALUES)
        return record if self.random() > 0.01 else self.choice(EDGE_CASE_VALUES)

    def text(self, body):
        text = json.dumps(
            body, indent=self.one(None, 1), ensure_ascii=self.random() < 0.5
        )
        if self.random() > 0.1:
            return text
        escaped = text.replace("trade", "tr\\u0061de").replace(
            "orderbook", "\\u006frderbook"
        )
        duplicate_keys = '{"type": 1, "cursor": "x", ' + text[1:]
        return self.one(
            None,
            "",
            "pong",
            f"[{text}]",
            text[:-1],
            f"{text} x",
            f"{text},{{}}",
            *[escaped, duplicate_keys] * 4,
        )

    def trade(self):
        return {
            "trade_id": str(self.randint(1, 12)),
            "yes_price_dollars": self.price(),
            "no_price_dollars": "0.5",
            "count_fp": self.qty(),
            "taker_side": self.one("yes", "no", "", None),
            "taker_outcome_side": self.one("yes", "", None),
            "taker_book_side": self.one("bid", None),
            "is_block_trade": self.one(True, False),
            "ts_ms": self.millis(),
        }

    def message(self, frame_type):
        epoch_seconds = self.one(None, 0, int(self.time().timestamp()))
        return {"market_ticker": self.hot(TICKERS)} | {
            "orderbook_snapshot": {
                "market_id": "x",
                "yes_dollars_fp": self.levels(),
                "no_dollars_fp": self.levels(),
            },
            "orderbook_delta": {
                "price_dollars": self.price(),
                "delta_fp": self.qty(),
                "side": self.one("yes", "yes", "no", "YES"),
                "ts_ms": self.one(None, self.millis(), str(self.millis())),
            },
            "trade": self.trade(),
            "market_lifecycle_v2": {
                "event_type": self.one(
                    "activated",
                    "deactivated",
                    "determined",
                    "settled",
                    "settled",
                    "other",
                ),
                **dict.fromkeys(("open_ts", "close_ts", "settled_ts"), epoch_seconds),
                "result": self.choice(RESULTS),
                "settlement_value": self.one("1", "0.5", "", None),
                "is_deactivated": self.one(True, None),
            },
        }.get(frame_type, {})

    def item(self, item_type):
        common_fields = {
            "title": self.one("A", "B", None),
            "additional_metadata": self.one(None, {}, {"b": 1, "a": "é"}),
        }
        time_fields = {
            "open_time": self.one(None, self.time().isoformat()),
            "close_time": self.time().isoformat(),
        }
        if item_type == "series":
            tags = self.one(["Esports"], ["x", "Video games"], ["esports"], [])
            record = common_fields | {
                "ticker": self.choice(SERIES),
                "tags": tags,
                "settlement_sources": self.one(None, [], [{"u": 1}]),
            }
        elif item_type in ("events", "event"):
            parent_keys = {
                "event_ticker": self.choice(EVENTS[:-1]),
                "series_ticker": self.one(*SERIES, "S9", ""),
            }
            record = (
                common_fields
                | time_fields
                | parent_keys
                | {"status": self.one("open", "open", "closed"), "markets": []}
            )
        elif item_type == "markets":
            parent_keys = {
                "event_ticker": self.choice(EVENTS),
                "series_ticker": self.one(*SERIES, "S9", "", None, None),
            }
            quotes = {
                "last_price_dollars": self.one(self.price(), ""),
                "yes_bid_dollars": self.price(),
                "volume_fp": self.qty(),
            }
            state = {
                "ticker": self.hot(TICKERS),
                "status": self.choice(STATUSES),
                "result": self.choice(RESULTS),
            }
            record = common_fields | time_fields | parent_keys | quotes | state
        elif item_type == "trades":
            created_time = datetime.fromtimestamp(self.millis() / 1000, UTC).isoformat()
            record = self.trade() | {
                "ticker": self.hot(TICKERS),
                "created_time": self.one(created_time, created_time, None),
            }
            record["ts_ms"] = self.one(None, record["ts_ms"])
        else:
            record = {"yes_dollars": self.levels(), "no_dollars": self.levels()}
        return self.spoil(record)

    def frames(self, count):
        last_seq = {}
        for arrival_no in sorted(self.sample(range(3 * count), count)):
            frame_type = self.one(
                *["orderbook_delta"] * 7,
                "orderbook_snapshot",
                "trade",
                "trade",
                "market_lifecycle_v2",
                "TRADE",
            )
            run_id, sid = self.hot([(1, 1), (1, 2), (2, 1), (None, 1), (3, None)])
            last_seq[run_id, sid] = last_seq.get((run_id, sid), 0) + self.one(
                *[1] * 25, 0, 2, 15, -3
            )
            envelope = {
                "type": frame_type,
                "sid": sid,
                "seq": last_seq[run_id, sid],
                "msg": self.spoil(self.message(frame_type)),
            }
            raw = self.text(self.spoil(envelope, 0.04))
            yield {
                "arrival_no": arrival_no,
                "received_ts": self.time(24),
                "run_id": run_id,
                "raw": raw,
            }

    def pages(self, count, arrival_no_limit):
        api_calls = [
            *(
                ("discovery", endpoint)
                for endpoint in ("/series", "/events", "/markets", "/markets")
            ),
            *(
                ("backfill", endpoint)
                for endpoint in (
                    "/series",
                    "/historical/markets",
                    "/markets",
                    "/events/E",
                    "/historical/trades",
                )
            ),
            *(
                ("metadata", "/markets"),
                ("sweep", "/markets"),
                ("sweep", "/unknown"),
                ("book_poll", "/markets/M/orderbook"),
            ),
            *[("trade_poll", "/markets/trades")] * 2,
        ]
        for arrival_no in self.sample(range(arrival_no_limit), count):
            caller, endpoint = self.choice(api_calls)
            payload_key = {
                "/events/E": "event",
                "/markets/M/orderbook": "orderbook_fp",
            }.get(endpoint, endpoint.split("/")[-1])
            payload = (
                [self.item(payload_key) for _ in range(self.one(0, *range(1, 8)))]
                if payload_key.endswith("s")
                else self.item(payload_key)
            )
            page_no = self.one(1, 1, 2, 2, 3, self.randint(1, 30))
            body = {
                payload_key: payload,
                "cursor": self.one(*[f"c{page_no + 1}"] * 8, "c2", "", None),
            }
            cursor = f"c{page_no}" if page_no > 1 else None
            params = {
                "series_ticker": self.one(*SERIES, "", None),
                "ticker": self.hot(TICKERS),
                "cursor": cursor,
            }
            yield {
                "arrival_no": arrival_no,
                "received_ts": self.time(24),
                "request_id": f"r{self.hot(range(40))}",
                "page_no": page_no,
                "caller": caller,
                "endpoint": endpoint,
                "params": params if self.random() > 0.03 else None,
                "raw": self.text(self.spoil(body, 0.05)),
            }

    def ladder(self):
        levels = [
            {"price": Decimal(price), "qty": Decimal(qty)}
            for price, qty in self.levels()
        ]
        return levels + self.one(
            *[[]] * 8, [None], [{"price": Decimal("0.5")}], [{"qty": Decimal(1)}]
        )

    def facts(self, count, make_fields):
        for row_id in self.sample(range(10 * count), count):
            market_id = self.hot(range(len(STORED_TICKERS) + 2))
            yield {
                "id": row_id,
                "market_id": market_id,
                "event_ts": self.fact_time(),
                "ingest_ts": self.fact_time(),
            } | make_fields()

    def stored_trades(self, count):
        def make_trade_fields():
            return {
                "trade_id": str(self.randint(1, 12)),
                "ticker": self.hot(TICKERS),
                "yes_price": Decimal(self.price()),
                "no_price": Decimal(self.price()),
                "quantity": Decimal(self.qty()),
                "taker_side": self.one("yes", "no", ""),
                "taker_book_side": "",
                "is_block_trade": self.one(True, False, False),
            } | (
                {"event_ts": datetime.fromtimestamp(self.millis() / 1000, UTC)}
                if self.random() < 0.2
                else {}
            )

        pre_poll_trades = (
            t
            for t in self.facts(count, make_trade_fields)
            if t["market_id"] % 2 or t["event_ts"] < NOW + timedelta(seconds=3)
        )
        return {
            (trade["trade_id"], trade["event_ts"]): trade
            for trade in pre_poll_trades
            if trade["event_ts"].year > 1970
        }.values()

    def requests(self, count):
        urls = [
            "/markets?a=1?b",
            "https://h.example/events/X",
            "/events/",
            "http://h?x=/y",
            "/markets/A/orderbook?d",
            "",
            None,
        ]
        for request_no in range(count):
            ts = self.one(self.time(1), self.time(30))
            record = {
                "request_no": request_no,
                "run_id": self.one(1, 2, 3, 99, None),
                "ts": ts,
                "url": self.hot(urls),
                "method": self.one("GET", "POST", None),
                "status_code": self.one(
                    *[200] * (3 if ts.hour == 17 else 50), 429, 429, 400, 503, 399, None
                ),
                "latency_ms": self.one(None, 0, *range(10, 40)),
                "retry_count": self.one(0, 2, None),
            }
            yield from [record] * self.one(1, 1, 1, 2)


def write_fuzz_tables(output_dir, seed: int) -> str:
    """Generate fuzz data for all input tables and write them to a directory."""
    gen = _FuzzDataGenerator(seed)
    audit_fields = {"ingest_ts": NOW, "last_seen_ts": NOW}

    def make_nullable_decimal(text):
        return gen.one(None, Decimal(text), Decimal(text))

    def make_update_fields():
        quotes = {
            "yes_bid": make_nullable_decimal(gen.price()),
            "no_bid": make_nullable_decimal(gen.price()),
            "volume": make_nullable_decimal(gen.qty()),
        }
        return quotes | {
            "status": gen.hot(STATUSES),
            "result": gen.one("", "", "", None, "yes"),
        }

    def make_snapshot_fields():
        empty_book_checksum = (
            "507743d2f673b31af26ef5aff0c5a6427ec051d684c8a0f9aa8a3d05243e9bf4"
        )
        return {
            "yes_bids": gen.ladder(),
            "no_bids": gen.ladder(),
            "checksum": gen.one(empty_book_checksum, empty_book_checksum.upper()),
        }

    def make_market(market_id, ticker):
        return audit_fields | {
            "id": market_id,
            "ticker": ticker,
            "event_ticker": gen.choice(EVENTS),
            "series_ticker": gen.hot(SERIES),
            "market_type": gen.one("binary", "binary", "binary", "scalar"),
            "yes_sub_title": gen.choice(TEAMS),
            "no_sub_title": gen.choice(TEAMS),
            "open_time": gen.one(*[NOW - timedelta(days=2)] * 4, NOW, None),
            "close_time": gen.one(
                *[NOW + timedelta(days=2)] * 3, NOW, gen.time(), None
            ),
            "status": gen.hot(STATUSES),
            "result": gen.choice(RESULTS),
        }

    def make_run_record():
        details = {
            "env": gen.one("demo", "prod", None),
            "version": gen.one("1", None),
            "host": gen.hot(["a", "A", "b", None]),
        }
        return details | {
            "run_id": gen.randint(1, 25),
            "kind": gen.one("start", "start", "stop", "START"),
            "ts": gen.time(1),
        }

    return write_tables(
        output_dir,
        feed_frames=gen.frames(2500),
        rest_pages=gen.pages(500, 7500),
        request_records=gen.requests(1000),
        run_records=[make_run_record() for _ in range(90)],
        market_series=[
            audit_fields | {"ticker": t, "category": c, "tags": ["a", None]}
            for t, c in zip(SERIES, ("esports", "Esports", None))
        ],
        market_events=[
            audit_fields | {"ticker": ticker, "series_ticker": gen.choice(SERIES)}
            for ticker in EVENTS[:3]
        ],
        markets=[
            make_market(*id_and_ticker) for id_and_ticker in enumerate(STORED_TICKERS)
        ],
        market_updates=gen.facts(400, make_update_fields),
        orderbook_snapshots=[
            row for row in gen.facts(600, make_snapshot_fields) if row["market_id"] != 5
        ],
        trades=gen.stored_trades(600),
        settlements=[
            {
                "id": n,
                "market_id": n,
                "settled_ts": NOW,
                "ingest_ts": NOW,
                "result": gen.choice(RESULTS[:-2]),
            }
            for n in gen.sample(range(len(STORED_TICKERS) + 2), 10)
        ],
        quality_events=[
            {
                "id": n,
                "ts": gen.time(2),
                "market_id": gen.one(0, 1, 77, None),
                "severity": "warning",
                "message": "m",
            }
            | {"event_type": gen.one("gap", "schema_drift", "stale")}
            for n in range(60)
        ],
    )
